-- The entry that stands for each review, with its cleaned text.
-- uses: best_entries
SELECT * EXCLUDE (body, marker),
       CASE WHEN NOT starts_with(text, '(Tran') THEN text
            WHEN marker > 0 THEN left(body, marker - 1)
            ELSE left(body, -1) END AS processed
FROM (SELECT *, substr(text, 24) AS body, strpos(substr(text, 24), chr(10) || chr(10) || '(Original)') AS marker
      FROM best_entries)
