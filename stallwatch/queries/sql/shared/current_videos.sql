-- The newest copy of each video.
-- uses: video_copies
SELECT * FROM video_copies
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY polled_at DESC, poll_id DESC, position) = 1
