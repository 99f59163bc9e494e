-- The article copies on the subject.
-- uses: article_copies
SELECT poll_id, position, title, description FROM article_copies WHERE on_subject
