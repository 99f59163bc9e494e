-- The softmax and ranks of ten times the cosine between text and label.
-- uses: review_texts, topic_names, review_vectors
WITH logits AS (
    SELECT t.review_id, label, label_order,
           10 * coalesce(list_dot_product(embedding, vector) / nullif(sqrt(
               list_dot_product(embedding, embedding) * list_dot_product(vector, vector)), 0), 0) AS logit
    FROM review_texts t
    JOIN topic_names ON true
    LEFT JOIN term_vectors ON term = label
    LEFT JOIN review_vectors v ON v.review_id IS NOT DISTINCT FROM t.review_id)
SELECT review_id, label, exp(logit) / sum(exp(logit)) OVER (PARTITION BY review_id) AS score,
       row_number() OVER (PARTITION BY review_id ORDER BY round(logit, 9) DESC, label_order)::INTEGER AS rank
FROM logits
