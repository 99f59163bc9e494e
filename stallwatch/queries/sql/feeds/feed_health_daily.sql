-- Each feed's polls, failures and longest wait per day.
-- uses: all_polls
SELECT feed, polled_at::DATE AS poll_date, count(*) AS polls, count(*) FILTER (size IS NULL) AS failed_polls,
       count(*) FILTER (size = 0) AS empty_polls, coalesce(sum(size), 0)::BIGINT AS records,
       max(gap) FILTER (size IS NOT NULL) // 1000000 AS longest_gap_seconds
FROM (SELECT *, epoch_us(polled_at)
                - epoch_us(lag(polled_at) OVER (PARTITION BY feed, size IS NULL ORDER BY polled_at, poll_id)) AS gap
      FROM all_polls)
GROUP BY ALL
