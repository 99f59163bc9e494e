-- Every non-null element of a document's reviews, with its parsed time.
SELECT crawl_id, crawled_at, place_id, city, position, entry.*,
       CASE WHEN regexp_full_match(entry.published_at_date,
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
            THEN try_cast(rtrim(entry.published_at_date, 'Z') AS TIMESTAMP) END AS published_date
FROM (SELECT *, unnest(reviews) AS entry, generate_subscripts(reviews, 1)::INTEGER - 1 AS position FROM place_docs)
WHERE entry IS NOT NULL
