-- Each author's best entry.
-- uses: review_entries
SELECT DISTINCT ON (reviewer_id) crawl_id, position, reviewer_id, reviewer_number_of_reviews
FROM review_entries
ORDER BY reviewer_number_of_reviews DESC NULLS LAST, crawled_at DESC, crawl_id DESC, position
