-- What each dish flag rests on.
-- uses: place_match, winning_entries
WITH found AS (
    SELECT place_id, title,
           coalesce(contains(lower(title), 'chicken') AND contains(lower(title), 'rice'), false) AS title_hit,
           coalesce(list_has_all(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}'), ['chicken', 'rice']), false)
               AS title_words,
           count(*) FILTER (contains(lower(text), 'chicken rice')) AS review_hits,
           count(*) FILTER (contains(lower(processed), 'chicken rice')) AS processed_hits
    FROM place_match LEFT JOIN winning_entries USING (place_id)
    WHERE matched
    GROUP BY place_id, title)
SELECT *,
       CASE WHEN title_hit AND review_hits > 0 THEN 'both' WHEN title_hit THEN 'title' ELSE 'reviews' END AS evidence,
       NOT title_words AND processed_hits < 2 AS weak
FROM found
