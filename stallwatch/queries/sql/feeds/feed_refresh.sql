-- The size and greatest date of each sheet, with the stamp.
-- uses: refresh_stamp, trend_report, news_archive, video_report
SELECT *, (SELECT stamp FROM refresh_stamp) AS stamp
FROM (SELECT 0 AS sheet_index, 'trends' AS sheet_name, count(*) AS data_rows, max(trend_date) AS greatest_date
      FROM trend_report
      UNION ALL SELECT 1, 'news', count(*), max(published_at) FROM news_archive
      UNION ALL SELECT 2, 'videos', count(*), max(published_at) FROM video_report)
