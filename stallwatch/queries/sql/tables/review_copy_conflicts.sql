-- The reviews whose copies differ, and whether the kept one equals the newest.
-- uses: review_entries, review_extract
WITH compared AS (
    SELECT review_id, count(*) AS copies, count(DISTINCT [place_id]) AS place_values,
           count(DISTINCT [stars]) AS star_values, count(DISTINCT [text]) AS text_values,
           first([place_id, stars::VARCHAR, text] ORDER BY crawled_at DESC, crawl_id DESC, position) AS newest
    FROM (SELECT DISTINCT * FROM review_entries)
    GROUP BY review_id)
SELECT compared.* EXCLUDE (newest), newest IS NOT DISTINCT FROM [place_id, stars::VARCHAR, text] AS kept_is_current
FROM compared JOIN review_extract USING (review_id)
WHERE greatest(place_values, star_values, text_values) > 1
