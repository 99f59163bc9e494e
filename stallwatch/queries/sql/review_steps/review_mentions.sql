-- Each review's phrase test.
-- uses: review_extract
SELECT review_id, place_id, coalesce(lower(text) LIKE '%chicken rice%', false) AS mentions_dish FROM review_extract
