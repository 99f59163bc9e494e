-- The summed lexicon weights of each text and label.
-- uses: review_texts, topic_names, review_tokens
SELECT t.review_id, n.label, n.label_order, coalesce(e.logit, 0) AS logit
FROM review_texts t
JOIN topic_names n ON true
LEFT JOIN (SELECT review_id, topic, sum(weight) AS logit
           FROM review_tokens JOIN topic_lexicon USING (term) GROUP BY ALL) e
    ON e.review_id IS NOT DISTINCT FROM t.review_id AND e.topic = n.label
