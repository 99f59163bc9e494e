-- Per source, the time from an article's publication to the first poll that had it.
-- uses: article_copies
WITH delays AS (
    SELECT source, greatest(epoch_us(min(polled_at)) - epoch_us(min(published)), 0) // 1000000 AS seconds
    FROM article_copies
    WHERE url IS NOT NULL AND published IS NOT NULL
    GROUP BY source, url)
SELECT source, count(*) AS articles, count(*) FILTER (seconds > 86400) AS late_articles,
       avg(seconds) AS mean_delay_seconds, max(seconds) AS longest_delay_seconds
FROM delays
GROUP BY source
