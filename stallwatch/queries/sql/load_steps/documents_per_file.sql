-- The number of documents of each good file that has any.
-- uses: raw_documents
SELECT file_id, regexp_matches(body, '^\s*\[') AS in_array, documents
FROM crawl_files JOIN (SELECT file_id, count(*) AS documents FROM raw_documents GROUP BY file_id) USING (file_id)
