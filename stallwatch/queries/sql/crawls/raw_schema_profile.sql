-- How often each key has each JSON type.
-- uses: raw_fields, raw_objects
SELECT scope, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(DISTINCT file_id) AS files, count(*) / max(objects) AS share
FROM raw_fields JOIN (SELECT scope, count(*) AS objects FROM raw_objects GROUP BY scope) USING (scope)
GROUP BY ALL
