-- The current videos on the subject.
-- uses: current_videos
SELECT video_id, published_at, channel_id, title, description, channel_title FROM current_videos WHERE on_subject
