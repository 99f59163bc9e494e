-- Each article's row in the sheet.
-- uses: news_archive
SELECT sheet_row, published_at, source, title, description FROM news_archive
