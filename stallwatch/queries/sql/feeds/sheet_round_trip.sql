-- Publishing the sheet does not change it.
SELECT * FROM news_sheet
