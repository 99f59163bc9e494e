-- The reviews of each place that name the dish, before and after cleanup.
-- uses: winning_entries
SELECT place_id, count(*) AS review_hits, count(*) FILTER (contains(lower(processed), 'chicken rice')) AS processed_hits
FROM winning_entries
WHERE contains(lower(text), 'chicken rice')
GROUP BY place_id
