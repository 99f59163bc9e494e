-- Where each article's winning copy is.
-- uses: stacked_articles
SELECT DISTINCT ON (source, title, description) source, title, description, poll_id, position
FROM stacked_articles
ORDER BY polled_at DESC NULLS LAST, poll_id DESC, position
