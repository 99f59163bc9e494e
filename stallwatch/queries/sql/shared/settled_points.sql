-- The current points that have a value and are not partial.
-- uses: stream_trend_snapshot
SELECT * FROM stream_trend_snapshot WHERE interest IS NOT NULL AND is_partial IS NOT TRUE
