-- The keywords of the merged reviews, all extracted afresh, and whether each text differs from the stored one.
-- uses: merged_texts as review_texts, review_keywords, review_process
SELECT review_id, keyword, merged.processed IS DISTINCT FROM old.processed AS rescored
FROM review_keywords
JOIN review_texts merged USING (review_id)
LEFT JOIN review_process old USING (review_id)
