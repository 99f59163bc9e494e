-- The amount after each text's first dollar sign, in cents.
-- uses: winning_entries
SELECT review_id,
       CASE WHEN length(amount.whole) BETWEEN 1 AND 6
            THEN (amount.whole || rpad(amount.part, 2, '0'))::BIGINT END AS cents,
       CASE WHEN processed IS NULL OR processed = 'None' THEN 'missing'
            WHEN cents IS NULL THEN 'tolerated' ELSE 'ok' END AS status
FROM (SELECT *, regexp_extract(processed, '^[^$]*\$([0-9]*)(?:\.([0-9]{1,2}))?', ['whole', 'part']) AS amount
      FROM winning_entries)
