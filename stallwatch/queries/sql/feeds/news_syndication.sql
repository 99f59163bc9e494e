-- The headlines that at least two sources carried.
-- uses: archived_articles
SELECT trim(lower(title), ' ') AS headline, count(*) AS articles, count(DISTINCT source) AS sources,
       first(source ORDER BY published, source) AS first_source, min(published) AS first_published,
       (epoch_us(max(published)) - epoch_us(min(published))) // 1000000 AS spread_seconds
FROM archived_articles
WHERE source <> '' AND published IS NOT NULL AND headline <> ''
GROUP BY headline
HAVING sources > 1
