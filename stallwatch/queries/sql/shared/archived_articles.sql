-- The news history with its valid times parsed.
-- uses: stream_news_upsert
SELECT *, CASE WHEN regexp_full_match(published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
               THEN try_cast(rtrim(published_at, 'Z') AS TIMESTAMP) END AS published
FROM stream_news_upsert
