-- The points at twice the mean of the 28 days before, or more.
-- uses: settled_points
SELECT keyword, geo, point.trend_date, point.interest, count(*) AS baseline_days,
       avg(earlier.interest) AS baseline_mean,
       point.interest / nullif(avg(earlier.interest), 0) AS ratio
FROM settled_points point JOIN settled_points earlier USING (keyword, geo)
WHERE point.trend_date - earlier.trend_date BETWEEN 1 AND 28 AND point.interest >= 20
GROUP BY keyword, geo, point.trend_date, point.interest
HAVING count(*) >= 14 AND point.interest * count(*) >= 2 * sum(earlier.interest)
