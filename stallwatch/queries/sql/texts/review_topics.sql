-- The softmax and ranks of the lexicon logits.
-- uses: lexicon_logits
SELECT review_id, label, power / sum(power) OVER (PARTITION BY review_id) AS score,
       row_number() OVER (PARTITION BY review_id ORDER BY round(logit, 9) DESC, label_order)::INTEGER AS rank
FROM (SELECT *, exp(logit - max(logit) OVER (PARTITION BY review_id)) AS power FROM lexicon_logits)
