-- The top-level values of each .json body, cut where the bracket depth returns to zero.
WITH pieces AS (
    SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS position
    FROM (SELECT file_id, regexp_extract_all(
              body,
              '"(?:[^"\\]|\\.)*"|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null|[^ \t\r\n]') AS found
          FROM crawl_files WHERE ends_with(file_name, '.json'))),
marked AS (
    -- DuckDB's own check would let stray words such as NaN and trailing commas pass.
    SELECT *, coalesce(sum((piece IN ('[', '{'))::INTEGER - (piece IN (']', '}'))::INTEGER)
                       OVER (in_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS opens,
           regexp_full_match(piece, '[^\[\]{}:,0-9]')
           OR (piece IN (']', '}') AND lag(piece, 1, '') OVER in_file = ',') AS stray
    FROM pieces
    WINDOW in_file AS (PARTITION BY file_id ORDER BY position))
SELECT file_id, value_index, string_agg(piece, ' ' ORDER BY position) AS value,
       json_valid(value) AND NOT bool_or(stray) AS good
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY file_id ORDER BY position) AS value_index FROM marked)
GROUP BY file_id, value_index
