-- Every entry's times labelled as Singapore time, given as readings in UTC.
-- uses: review_entries
SELECT crawl_id, timezone('UTC', timezone('Asia/Singapore', crawled_at)) AS crawled_at, review_id, published_at_date,
       timezone('UTC', timezone('Asia/Singapore', published_date)) AS published_date
FROM review_entries
