-- Every key of every raw object, with its value read as text, number, integer and boolean.
-- uses: raw_objects
SELECT * EXCLUDE (written),
       CASE WHEN kind = 'VARCHAR' OR regexp_full_match(written, '-?\d+') THEN written END AS as_text,
       CASE WHEN kind = 'DOUBLE' OR regexp_full_match(written, '-?\d+(\.\d+)?') THEN written END AS numeral,
       try_cast(numeral AS DOUBLE) AS as_double, try_cast(try_cast(numeral AS DECIMAL(38, 0)) AS BIGINT) AS as_integer,
       CASE WHEN written IN ('true', 'false') THEN written = 'true' END AS as_boolean
FROM (SELECT file_id, doc_index, scope, entry_index, unnest(json_keys(object)) AS key_name,
             unnest(json_type(object, '$.*')) AS kind, unnest(json_extract_string(object, '$.*')) AS written
      FROM raw_objects)
