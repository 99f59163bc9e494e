-- The entry that stands for each review.
-- uses: review_entries
SELECT * FROM review_entries
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY reviewer_number_of_reviews DESC NULLS LAST, crawled_at DESC, crawl_id DESC, position) = 1
