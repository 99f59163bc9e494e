-- Each poll of the three feeds once, with the length of its list.
SELECT 'trends' AS feed, poll_id, polled_at, len(points) AS size FROM trend_polls
UNION SELECT 'news', poll_id, polled_at, len(articles) FROM news_polls
UNION SELECT 'videos', poll_id, polled_at, len(result_items) FROM video_polls
