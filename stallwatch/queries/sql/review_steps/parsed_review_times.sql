-- Each entry's written and parsed time.
-- uses: review_entries
SELECT crawl_id, position, published_at_date, published_date FROM review_entries
