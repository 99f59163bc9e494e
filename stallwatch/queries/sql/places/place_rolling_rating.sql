-- Each place's trailing and all-time mean on every rated day.
-- uses: identified_reviews
WITH rated AS (
    SELECT place_id, published_date::DATE AS day, rating FROM identified_reviews WHERE rating IS NOT NULL)
SELECT place_id, review_date, count(*) FILTER (day = review_date) AS day_ratings,
       count(*) FILTER (day >= review_date - 89) AS ratings_90d,
       avg(rating) FILTER (day >= review_date - 89) AS mean_90d,
       avg(rating) AS mean_to_date
FROM (SELECT DISTINCT place_id, day AS review_date FROM rated) JOIN rated USING (place_id)
WHERE day <= review_date
GROUP BY place_id, review_date
