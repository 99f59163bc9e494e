-- Both tests of each place.
-- uses: title_mentions, place_review_mentions
SELECT * FROM title_mentions LEFT JOIN place_review_mentions USING (place_id)
