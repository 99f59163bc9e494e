-- The snippet fields of every current video.
-- uses: current_videos
SELECT video_id, published_at, channel_id, title, description, channel_title FROM current_videos
