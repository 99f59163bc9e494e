-- The stretches of a place's documents with equal tracked values.
-- uses: place_visits
WITH visits AS (
    SELECT DISTINCT place_id, crawled_at, crawl_id, title, category_name, address, phone,
           [title, category_name, address, phone] AS tracked
    FROM place_visits WHERE place_id IS NOT NULL),
marked AS (
    SELECT *,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY place_id ORDER BY crawled_at, crawl_id) AS changed
    FROM visits),
numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY place_id ORDER BY crawled_at, crawl_id)::INTEGER AS version
    FROM marked)
SELECT place_id, version, title, category_name, address, phone, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY place_id ORDER BY version) AS valid_to, count(*) AS documents
FROM numbered
GROUP BY place_id, version, title, category_name, address, phone
