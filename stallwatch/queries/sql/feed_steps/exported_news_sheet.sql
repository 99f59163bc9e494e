-- The header alone is enough to read the sheet back.
SELECT * FROM news_sheet
