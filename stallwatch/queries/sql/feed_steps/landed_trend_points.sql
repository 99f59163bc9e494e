-- Landing the responses does not change their points.
-- uses: trend_points
SELECT * FROM trend_points
