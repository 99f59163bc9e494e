-- One row per review.
-- uses: winning_entries
SELECT place_id, review_id, published_date, stars, text, likes_count, reviewer_id FROM winning_entries
