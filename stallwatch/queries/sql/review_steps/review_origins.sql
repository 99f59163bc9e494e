-- Where each review's best entry is.
-- uses: winning_entries
SELECT review_id, place_id, crawl_id, position FROM winning_entries
