-- The stored and delivered reviews merged, with the action on each.
-- uses: winning_entries, delivered_reviews
WITH sides AS (
    SELECT *, (place_id, published_date, stars, text, likes_count, reviewer_id) AS content
    FROM (SELECT *, false AS is_new FROM winning_entries
          UNION ALL BY NAME SELECT *, true AS is_new FROM delivered_reviews)
    WHERE review_id IS NOT NULL)
SELECT won.place_id, review_id, won.published_date, won.stars, won.text, won.likes_count, won.reviewer_id,
       CASE WHEN old.is_new IS NULL THEN 'inserted' WHEN won.content IS DISTINCT FROM old.content THEN 'updated'
            ELSE 'kept' END AS action
FROM sides won LEFT JOIN (SELECT * FROM sides WHERE NOT is_new) old USING (review_id)
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY won.reviewer_number_of_reviews DESC NULLS LAST, won.is_new DESC) = 1
