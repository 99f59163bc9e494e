-- Each picked term and its lemma.
-- uses: keyword_mmr
SELECT review_id, term, coalesce(lemma, term) AS lemma FROM keyword_mmr LEFT JOIN lemma_forms ON form = term
