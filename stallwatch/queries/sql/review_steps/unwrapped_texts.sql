-- Each text before and after cleanup.
-- uses: winning_entries
SELECT review_id, text, processed FROM winning_entries
