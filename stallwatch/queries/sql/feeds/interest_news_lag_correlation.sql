-- Each series' correlation with the daily number of articles at fifteen lags.
-- uses: archived_articles, settled_points
WITH daily AS (SELECT published::DATE AS day, count(*) AS articles FROM archived_articles GROUP BY ALL),
paired AS (
    SELECT keyword, geo, lag_days, interest, coalesce(articles, 0) AS coverage
    FROM (SELECT *, unnest(range(-7, 8))::INTEGER AS lag_days FROM settled_points)
    LEFT JOIN daily ON day = trend_date - lag_days)
SELECT keyword, geo, lag_days, count(*) AS pairs,
       CASE WHEN count(DISTINCT interest) > 1 AND count(DISTINCT coverage) > 1
            THEN round(corr(interest, coverage), 9) END AS correlation
FROM paired
GROUP BY ALL
HAVING count(*) >= 14
