-- Whether either test of a place passes.
-- uses: title_and_review_mentions
SELECT place_id, title_hit OR coalesce(review_hit, false) AS matched
FROM title_and_review_mentions WHERE place_id IS NOT NULL
