-- The fresh copies on the subject, and the rows of the sheet.
-- uses: article_copies
SELECT * EXCLUDE (published, searched, on_subject) FROM article_copies WHERE on_subject
UNION ALL BY NAME
SELECT * RENAME (row_no AS position) FROM news_sheet
