-- A batch load records the same outcomes as a streamed one.
-- uses: stream_crawl_load
SELECT * FROM stream_crawl_load
