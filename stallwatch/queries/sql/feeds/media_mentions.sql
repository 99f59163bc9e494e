-- The dated articles and videos on the subject.
-- uses: archived_articles, current_videos
SELECT 'news' AS medium, source AS outlet, url AS ref, title, description, published
FROM archived_articles WHERE published IS NOT NULL
UNION ALL
SELECT 'video', channel_id, video_id, title, description, published
FROM current_videos WHERE on_subject AND published IS NOT NULL
