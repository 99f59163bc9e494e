-- Each place's title test.
-- uses: place_extract
SELECT place_id, title, coalesce(lower(title) LIKE '%chicken%' AND lower(title) LIKE '%rice%', false) AS title_hit
FROM place_extract
