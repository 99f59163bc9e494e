-- Each outlet's weekly mentions, share and rank.
-- uses: media_mentions
WITH weekly AS (
    SELECT medium, date_trunc('week', published)::DATE AS week_start, outlet, count(*) AS mentions
    FROM media_mentions WHERE outlet <> '' GROUP BY ALL)
SELECT now.*, now.mentions / sum(now.mentions) OVER (PARTITION BY now.medium, now.week_start) AS share,
       rank() OVER (PARTITION BY now.medium, now.week_start ORDER BY now.mentions DESC)::INTEGER AS rank,
       coalesce(earlier.mentions, 0) AS previous_mentions
FROM weekly now
LEFT JOIN weekly earlier
    ON earlier.medium = now.medium AND earlier.outlet = now.outlet AND earlier.week_start = now.week_start - 7
