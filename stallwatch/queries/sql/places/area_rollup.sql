-- Places and the ratings of matched ones at four levels of area.
-- uses: place_match, matched_reviews
SELECT (3 - bit_count(grouping(country_code, p.city, neighborhood)))::INTEGER AS level,
       country_code, p.city, neighborhood,
       count(DISTINCT place_id) AS places, count(DISTINCT place_id) FILTER (matched) AS matched_places,
       count(rating) AS ratings, count(DISTINCT reviewer_id) FILTER (rating IS NOT NULL) AS reviewers,
       avg(rating) AS mean_stars
FROM place_match p LEFT JOIN matched_reviews USING (place_id)
GROUP BY ROLLUP (country_code, p.city, neighborhood)
