-- Every poll row of the three feeds.
SELECT 'trends' AS feed, poll_id, polled_at, len(points)::INTEGER AS size FROM trend_polls
UNION ALL SELECT 'news', poll_id, polled_at, len(articles)::INTEGER FROM news_polls
UNION ALL SELECT 'videos', poll_id, polled_at, len(result_items)::INTEGER FROM video_polls
