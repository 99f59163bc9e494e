-- The entry that stands for each review of the delivery.
-- uses: delivered_entries
SELECT * FROM delivered_entries QUALIFY standing = min(standing) OVER (PARTITION BY review_id)
