-- The raw documents, their locations and their review entries, where these are objects.
-- uses: raw_documents
SELECT * FROM (
    SELECT file_id, doc_index, 'place' AS scope, NULL::INTEGER AS entry_index, src AS object FROM raw_documents
    UNION ALL
    SELECT file_id, doc_index, 'location', NULL, src -> '$.location' FROM raw_documents
    UNION ALL
    SELECT file_id, doc_index, 'review', generate_subscripts(entries, 1)::INTEGER - 1, unnest(entries)
    FROM (SELECT *, json_extract(src, '$.reviews[*]') AS entries FROM raw_documents))
WHERE json_type(object) = 'OBJECT'
