-- The reviews that have an id, with their stars as a rating if they are on the scale.
-- uses: winning_entries
SELECT *, CASE WHEN stars BETWEEN 1 AND 5 THEN stars END AS rating FROM winning_entries WHERE review_id IS NOT NULL
