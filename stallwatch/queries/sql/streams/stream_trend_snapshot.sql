-- The points of each keyword's and region's newest response.
-- uses: trend_points
SELECT keyword, geo, trend_date, interest, is_partial, poll_id
FROM trend_points
WHERE trend_date BETWEEN DATE '2022-06-01' AND polled_at::DATE
  AND poll_id IN (SELECT first(poll_id ORDER BY polled_at DESC, poll_id DESC)
                  FROM trend_polls WHERE len(points) > 0 GROUP BY keyword, geo)
