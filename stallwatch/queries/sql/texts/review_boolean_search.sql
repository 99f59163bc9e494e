-- The reviews since the event that have a phrase of every group of a search.
-- uses: identified_reviews
WITH phrases(search_name, group_count, phrase_group, phrase) AS (VALUES
    ('dish', 1, 1, 'chicken rice'),
    ('event', 2, 1, 'chicken'), ('event', 2, 2, 'ban'), ('event', 2, 2, 'export'), ('event', 2, 2, 'price'),
    ('supply', 2, 1, 'chicken'), ('supply', 2, 2, 'frozen'), ('supply', 2, 2, 'shortage'), ('supply', 2, 2, 'sold out'))
SELECT search_name, review_id, place_id, published_date, stars, count(DISTINCT phrase)::INTEGER AS phrases_found
FROM identified_reviews JOIN phrases ON contains(lower(processed), phrase)
WHERE published_date >= '2022-06-01'
GROUP BY ALL
HAVING count(DISTINCT phrase_group) = max(group_count)
