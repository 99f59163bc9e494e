-- The snippet fields of every video copy.
-- uses: video_copies
SELECT video_id, published_at, channel_id, title, description, channel_title FROM video_copies
