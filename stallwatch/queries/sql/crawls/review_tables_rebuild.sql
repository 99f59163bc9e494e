-- Each review of the delivery, after the rules for the archive were applied to the delivery instead.
-- uses: delivered_reviews as best_entries, delivered_places as place_extract
-- uses: place_match, review_process, review_topics, review_keywords
SELECT review_id, place_id, reviewer_id, published_date, processed, matched, reviewer_number_of_reviews,
       label AS top_label, score AS top_score, keywords
FROM review_process
LEFT JOIN place_match USING (place_id)
LEFT JOIN (SELECT reviewer_id, max(reviewer_number_of_reviews) AS reviewer_number_of_reviews
           FROM delivered_entries GROUP BY reviewer_id) USING (reviewer_id)
LEFT JOIN (SELECT * FROM review_topics WHERE rank = 1) USING (review_id)
LEFT JOIN (SELECT review_id, string_agg(keyword, ',' ORDER BY keyword) AS keywords
           FROM review_keywords GROUP BY review_id) USING (review_id)
WHERE review_id IS NOT NULL
