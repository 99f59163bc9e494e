-- The cleaned reviews with the document that supplied each.
-- uses: review_process, winning_entries
SELECT cleaned.*, crawl_id
FROM review_process cleaned JOIN winning_entries entry ON entry.review_id IS NOT DISTINCT FROM cleaned.review_id
