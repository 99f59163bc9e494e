-- What the translation cleanup takes from each kind of text.
-- uses: winning_entries
SELECT CASE WHEN NOT starts_with(text, '(Tran') THEN 'untouched'
            WHEN NOT regexp_full_match(left(text, 23), '\(Translated by [^()]*\) ') THEN 'no_translation'
            WHEN contains(substr(text, 24), chr(10) || chr(10) || '(Original)') THEN 'with_original'
            ELSE 'without_original' END AS wrapper,
       count(*) AS reviews, sum(length(text) - length(processed))::BIGINT AS characters_removed,
       count(*) FILTER (text <> '' AND processed = '') AS emptied,
       count(*) FILTER (contains(lower(text), 'chicken rice') AND NOT contains(lower(processed), 'chicken rice'))
           AS mentions_lost
FROM winning_entries
WHERE text <> 'None'
GROUP BY wrapper
