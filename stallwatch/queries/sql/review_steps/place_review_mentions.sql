-- Whether any of a place's reviews passes.
-- uses: review_mentions
SELECT place_id, max(mentions_dish) AS review_hit FROM review_mentions GROUP BY place_id
