-- The days whose reported interest changed between polls.
-- uses: trend_points
SELECT keyword, geo, trend_date, count(*) AS reports, first(interest ORDER BY polled_at, poll_id) AS first_interest,
       last(interest ORDER BY polled_at, poll_id) AS last_interest, min(interest) AS min_interest,
       max(interest) AS max_interest, count(*) FILTER (interest <> previous) AS changes
FROM (SELECT *, lag(interest) OVER (PARTITION BY keyword, geo, trend_date ORDER BY polled_at, poll_id) AS previous
      FROM trend_points WHERE interest IS NOT NULL AND is_partial IS NOT TRUE)
GROUP BY ALL
HAVING count(DISTINCT interest) > 1
