-- Each article copy's source name.
-- uses: article_copies
SELECT poll_id, position, source FROM article_copies
