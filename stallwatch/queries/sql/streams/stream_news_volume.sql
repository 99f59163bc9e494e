-- Distinct articles on the subject per source and sliding day.
-- uses: article_copies
SELECT period_start, period_start + INTERVAL 24 HOUR AS period_end, source, count(*) AS articles
FROM (SELECT source, time_bucket(INTERVAL 6 HOUR, published) - to_hours(unnest([0, 6, 12, 18])) AS period_start
      FROM (SELECT DISTINCT source, title, description, published
            FROM article_copies WHERE on_subject AND published IS NOT NULL))
GROUP BY period_start, source
