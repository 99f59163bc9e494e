-- The mean embedding of each text's candidates.
-- uses: keyword_candidates
SELECT review_id, list(mean ORDER BY axis) AS vector
FROM (SELECT review_id, axis, avg(part) AS mean
      FROM (SELECT review_id, unnest(embedding) AS part, generate_subscripts(embedding, 1) AS axis
            FROM keyword_candidates JOIN term_vectors USING (term))
      GROUP BY ALL)
GROUP BY review_id
