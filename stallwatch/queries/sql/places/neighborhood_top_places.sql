-- The five best matched places per neighborhood, by a shrunk mean.
-- uses: matched_reviews, place_match
WITH scored AS (
    SELECT p.city, neighborhood, place_id, title, count(rating) AS ratings, avg(rating) AS mean_stars,
           (sum(rating) + 10 * (SELECT avg(rating) FROM matched_reviews)) / (count(rating) + 10) AS score
    FROM place_match p JOIN matched_reviews USING (place_id)
    WHERE rating IS NOT NULL AND p.city IS NOT NULL AND neighborhood IS NOT NULL
    GROUP BY p.city, neighborhood, place_id, title)
SELECT city, neighborhood,
       row_number() OVER (PARTITION BY city, neighborhood
                          ORDER BY round(score, 9) DESC, ratings DESC, place_id)::INTEGER AS rank,
       place_id, title, ratings, mean_stars, score
FROM scored
QUALIFY rank <= 5
