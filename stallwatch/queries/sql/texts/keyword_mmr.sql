-- Five greedy picks per text. Each step ranks the candidates that remain.
-- uses: keyword_relevance
WITH RECURSIVE contest AS (
    SELECT review_id, term, embedding, relevance, 1 AS pick, NULL::DOUBLE AS closeness,
           row_number() OVER (PARTITION BY review_id ORDER BY round(relevance, 9) DESC, term) AS standing
    FROM keyword_relevance JOIN term_vectors USING (term)
    UNION ALL
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY round(relevance / 2 - closeness / 2, 9) DESC, term)
    FROM (SELECT rest.review_id, rest.term, rest.embedding, rest.relevance, rest.pick + 1,
                 greatest(rest.closeness, coalesce(
                     list_dot_product(rest.embedding, best.embedding) / nullif(sqrt(
                         list_dot_product(rest.embedding, rest.embedding)
                         * list_dot_product(best.embedding, best.embedding)), 0), 0)) AS closeness
          FROM contest rest JOIN contest best ON best.review_id IS NOT DISTINCT FROM rest.review_id
          WHERE best.standing = 1 AND rest.standing > 1 AND rest.pick < 5))
SELECT review_id, pick, term, relevance FROM contest WHERE standing = 1
