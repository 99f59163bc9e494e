-- The news history, numbered newest first.
-- uses: stream_news_upsert
SELECT row_number() OVER (
           ORDER BY published_at DESC NULLS LAST, source NULLS LAST, title NULLS LAST, description NULLS LAST)
           AS sheet_row,
       * EXCLUDE (poll_id, polled_at)
FROM stream_news_upsert
