-- The outcome of each file.
-- uses: json_values, raw_documents
SELECT file_id, file_name,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN file_id IN (SELECT file_id FROM json_values WHERE NOT good) THEN 'skipped' ELSE 'loaded' END AS status,
       (SELECT count(*) FROM raw_documents d WHERE d.file_id = f.file_id) AS documents
FROM crawl_files f
