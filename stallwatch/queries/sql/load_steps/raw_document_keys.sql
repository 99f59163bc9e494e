-- Each raw document's JSON type and keys.
-- uses: raw_documents
SELECT file_id, doc_index,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       coalesce(array_to_string(list_sort(json_keys(src)), ','), '') AS key_names
FROM (SELECT *, json_type(src) AS kind FROM raw_documents)
