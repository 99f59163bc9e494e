-- The rank of each text's labels.
-- uses: review_topics
SELECT review_id, label, rank FROM review_topics
