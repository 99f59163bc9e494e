-- The distinct lemmas of each text's picks, or one null.
-- uses: review_texts, keyword_mmr
SELECT DISTINCT t.review_id, coalesce(lemma, term) AS keyword
FROM review_texts t
LEFT JOIN keyword_mmr m ON m.review_id IS NOT DISTINCT FROM t.review_id
LEFT JOIN lemma_forms ON form = term
