-- The newest copy of each article.
-- uses: stacked_articles
SELECT source, author, title, description, url, published_at, content, note, poll_id, polled_at
FROM stacked_articles
QUALIFY row_number() OVER (
    PARTITION BY source, title, description ORDER BY polled_at DESC NULLS LAST, poll_id DESC, position) = 1
