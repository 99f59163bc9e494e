-- The current videos of the watched channels.
-- uses: video_catalogue
SELECT * FROM video_catalogue WHERE regexp_full_match(channel_id, 'watch-[1-6]')
