-- Every article of every response, with its parsed time and whether it is on the subject.
SELECT article.source.name AS source, article.* EXCLUDE (source), poll_id, polled_at, position,
       CASE WHEN regexp_full_match(article.published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
            THEN try_cast(rtrim(article.published_at, 'Z') AS TIMESTAMP) END AS published,
       lower(concat(article.title, ' ', article.description)) AS searched,
       contains(searched, 'malaysia chicken') AND contains(searched, 'export') AS on_subject
FROM (SELECT *, unnest(articles) AS article, generate_subscripts(articles, 1)::INTEGER - 1 AS position FROM news_polls)
WHERE article IS NOT NULL
