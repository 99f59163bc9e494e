-- The quoted prices by country and month.
-- uses: quoted_prices, place_match
SELECT country_code, date_trunc('month', published_date)::DATE AS month, count(*) AS mentions,
       count(DISTINCT review_id) AS reviews, avg(price) AS mean_price, median(price) AS median_price
FROM quoted_prices JOIN place_match USING (place_id)
GROUP BY ALL
