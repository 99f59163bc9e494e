-- The id and title at each position of each response.
-- uses: video_copies
SELECT poll_id, position, video_id, title FROM video_copies
