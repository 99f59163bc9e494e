-- Each response's points from the start through the day of its poll.
-- uses: trend_points
SELECT keyword, geo, trend_date, interest, is_partial, poll_id
FROM trend_points
WHERE trend_date BETWEEN DATE '2022-06-01' AND polled_at::DATE
