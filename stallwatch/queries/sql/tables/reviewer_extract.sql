-- Each author's entry with the highest review count.
-- uses: review_entries
SELECT reviewer_id, is_local_guide, reviewer_number_of_reviews
FROM review_entries
QUALIFY row_number() OVER (
    PARTITION BY reviewer_id
    ORDER BY reviewer_number_of_reviews DESC NULLS LAST, crawled_at DESC, crawl_id DESC, position) = 1
