-- Fresh copies and sheet rows before any is dropped.
-- uses: stacked_articles
SELECT * FROM stacked_articles
