-- The cleaned reviews. The instant is given as its reading in UTC.
-- uses: winning_entries
SELECT place_id, review_id, timezone('UTC', timezone('Asia/Singapore', published_date)) AS published_date,
       stars, text, likes_count, reviewer_id, processed
FROM winning_entries
