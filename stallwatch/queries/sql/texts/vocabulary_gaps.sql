-- The candidates of five or more reviews that have no vector.
-- uses: keyword_candidates, identified_reviews
SELECT term, count(*) AS reviews, count(DISTINCT place_id) AS places
FROM keyword_candidates JOIN identified_reviews USING (review_id) ANTI JOIN term_vectors USING (term)
GROUP BY term
HAVING reviews >= 5
