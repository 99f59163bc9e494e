-- Storing the keyword rows does not change them.
-- uses: review_keywords
SELECT * FROM review_keywords
