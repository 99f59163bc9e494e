-- Each text's best label, or 'none' if all tie.
-- uses: lexicon_logits
SELECT review_id,
       CASE WHEN min(round(logit, 9)) = max(round(logit, 9)) THEN 'none'
            ELSE first(label ORDER BY round(logit, 9) DESC, label_order) END AS topic
FROM lexicon_logits
GROUP BY review_id
