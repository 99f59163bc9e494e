-- The places that serve each listed dish.
-- uses: place_extract, review_extract
SELECT place_id, dish,
       coalesce(list_bool_and([contains(lower(title), word) FOR word IN string_split(dish, ' ')]), false) AS title_hit,
       count(*) FILTER (contains(lower(text), dish)) AS review_hits
FROM place_extract
LEFT JOIN review_extract USING (place_id)
JOIN unnest(['chicken rice', 'duck rice', 'fish soup', 'prawn noodles', 'laksa', 'satay']) AS dishes(dish) ON true
WHERE place_id IS NOT NULL
GROUP BY place_id, dish, title
HAVING title_hit OR review_hits > 0
