-- The cosine of each candidate with its text.
-- uses: keyword_candidates, review_vectors
SELECT c.review_id, term,
       coalesce(list_dot_product(embedding, vector)
                / nullif(sqrt(list_dot_product(embedding, embedding) * list_dot_product(vector, vector)), 0), 0)
           AS relevance
FROM keyword_candidates c
JOIN term_vectors USING (term)
JOIN review_vectors v ON v.review_id IS NOT DISTINCT FROM c.review_id
