-- Each text's keywords on one line.
-- uses: review_keywords
SELECT review_id, coalesce(string_agg(keyword, ',' ORDER BY keyword), '') AS keywords
FROM review_keywords
GROUP BY review_id
