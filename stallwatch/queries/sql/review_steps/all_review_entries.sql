-- Every entry as it was crawled.
-- uses: review_entries
SELECT * EXCLUDE (city, published_date) FROM review_entries
