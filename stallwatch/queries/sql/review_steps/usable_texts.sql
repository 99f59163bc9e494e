-- The texts that are neither null nor the missing-text marker.
-- uses: review_texts
SELECT * FROM review_texts
