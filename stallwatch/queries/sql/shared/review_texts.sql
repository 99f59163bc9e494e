-- The cleaned texts.
-- uses: winning_entries
SELECT review_id, processed FROM winning_entries WHERE processed <> 'None'
