-- Each review's reading, and the reading in UTC when Singapore's clocks showed it.
-- uses: winning_entries
SELECT review_id, published_date, timezone('UTC', timezone('Asia/Singapore', published_date)) AS instant
FROM winning_entries
