-- The delivery's entries, numbered in the order in which they win.
-- uses: raw_documents_typed
SELECT place_id, review_id,
       CASE WHEN regexp_full_match(published_at_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
            THEN try_cast(rtrim(published_at_date, 'Z') AS TIMESTAMP) END AS published_date,
       stars, text, likes_count, reviewer_id, is_local_guide, reviewer_number_of_reviews,
       row_number() OVER (ORDER BY reviewer_number_of_reviews DESC NULLS LAST, landed_at DESC, file_id DESC,
                                   doc_index DESC, entry_index) AS standing
FROM raw_documents_typed JOIN crawl_files USING (file_id)
WHERE entry_index IS NOT NULL
