-- The distinct words of each text that are no stop words.
-- uses: review_tokens
SELECT review_id, term, count(*) AS occurrences FROM review_tokens ANTI JOIN stop_words USING (term) GROUP BY ALL
