-- The time of the latest poll on Singapore's clocks.
-- uses: all_polls
SELECT strftime(timezone('Asia/Singapore', timezone('UTC', max(polled_at))), '%Y-%m-%d %H:%M:%S') AS stamp
FROM all_polls
