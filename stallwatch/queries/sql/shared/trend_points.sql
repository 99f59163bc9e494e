-- The last point of each date in each response.
SELECT poll_id, polled_at, keyword, geo, point.*
FROM (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS position FROM trend_polls)
WHERE point.trend_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, point.trend_date ORDER BY position DESC) = 1
