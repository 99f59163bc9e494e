-- Each poll's time as a date and as a date-time.
-- uses: poll_log
SELECT feed, poll_id, strftime(polled_at, '%Y-%m-%d') AS poll_date,
       strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS poll_time
FROM poll_log
