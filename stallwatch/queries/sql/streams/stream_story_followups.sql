-- Articles and the videos with their headline within 48 hours.
-- uses: article_copies, video_copies
SELECT url, video_id, min(epoch_us(video.published) - epoch_us(article.published)) // 1000000 AS lag_seconds
FROM article_copies article
JOIN video_copies video ON nullif(trim(lower(article.title), ' '), '') = trim(lower(video.title), ' ')
WHERE url IS NOT NULL AND video.published BETWEEN article.published AND article.published + INTERVAL 48 HOUR
GROUP BY url, video_id
