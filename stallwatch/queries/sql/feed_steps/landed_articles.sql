-- Every article copy as it was polled.
-- uses: article_copies
SELECT * EXCLUDE (published, searched, on_subject) FROM article_copies
