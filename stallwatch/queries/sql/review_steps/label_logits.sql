-- Each text's logit and score per label.
-- uses: review_topics, lexicon_logits
SELECT scored.review_id, scored.label, logit, score
FROM review_topics scored
JOIN lexicon_logits summed ON summed.review_id IS NOT DISTINCT FROM scored.review_id AND summed.label = scored.label
