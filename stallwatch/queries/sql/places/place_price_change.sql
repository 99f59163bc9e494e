-- The median quoted price before and since the event, at the matched places that have both.
-- uses: quoted_prices, place_match
SELECT place_id, title, count(*) FILTER (early) AS quotes_before, count(*) FILTER (NOT early) AS quotes_after,
       median(price) FILTER (early) AS price_before, median(price) FILTER (NOT early) AS price_after,
       price_after / price_before - 1 AS relative_change
FROM (SELECT *, published_date < '2022-06-01' AS early FROM quoted_prices) JOIN place_match USING (place_id)
GROUP BY place_id, title
HAVING quotes_before > 0 AND quotes_after > 0
