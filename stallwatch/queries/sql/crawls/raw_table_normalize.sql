-- The delivery's places with counts of their reviews.
-- uses: delivered_entries, delivered_places, delivered_reviews
WITH guides AS (
    SELECT reviewer_id FROM delivered_entries GROUP BY reviewer_id HAVING first(is_local_guide ORDER BY standing))
SELECT p.*, count(standing) AS stored_reviews, count(published_date) AS dated_reviews,
       count(guides.reviewer_id) AS guide_reviews
FROM delivered_places p
LEFT JOIN delivered_reviews r ON r.place_id IS NOT DISTINCT FROM p.place_id
LEFT JOIN guides ON guides.reviewer_id = r.reviewer_id
GROUP BY ALL
