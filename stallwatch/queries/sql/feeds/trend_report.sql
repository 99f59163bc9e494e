-- The current series of the watched keyword and regions.
-- uses: stream_trend_snapshot
SELECT strftime(trend_date, '%Y-%m-%d') AS trend_date, interest, is_partial, geo AS country
FROM stream_trend_snapshot
WHERE keyword = 'chicken rice' AND geo IN ('SG', 'MY')
