-- Every video copy as it was polled.
-- uses: video_copies
SELECT * EXCLUDE (published, searched, on_subject) FROM video_copies
