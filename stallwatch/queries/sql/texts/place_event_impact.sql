-- Each matched place's reviews before and since the event.
-- uses: place_match, identified_reviews, main_topics
SELECT place_id, count(*) FILTER (early) AS reviews_before, count(*) FILTER (NOT early) AS reviews_after,
       avg(rating) FILTER (early) AS stars_before, avg(rating) FILTER (NOT early) AS stars_after,
       avg((topic = 'price')::INTEGER) FILTER (early) AS price_share_before,
       avg((topic = 'price')::INTEGER) FILTER (NOT early) AS price_share_after
FROM place_match
LEFT JOIN (SELECT *, published_date < '2022-06-01' AS early FROM identified_reviews) USING (place_id)
LEFT JOIN main_topics USING (review_id)
WHERE matched
GROUP BY place_id
