-- The documents of the good files, a top-level array giving its elements.
-- uses: json_values
WITH listed AS MATERIALIZED (
    SELECT file_id, value_index, CASE WHEN starts_with(value, '[') THEN value ELSE '[' || value || ']' END AS elements
    FROM json_values
    QUALIFY bool_and(good) OVER (PARTITION BY file_id))
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY value_index, position)::INTEGER - 1 AS doc_index,
       landed_at, src
FROM (SELECT file_id, value_index, unnest(json_extract(elements, '$[*]')) AS src,
             unnest(range(json_array_length(elements)::BIGINT)) AS position
      FROM listed)
JOIN crawl_files USING (file_id)
