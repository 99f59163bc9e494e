-- Three columns of the review table.
-- uses: review_extract
SELECT place_id, review_id, stars FROM review_extract
