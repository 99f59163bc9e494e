-- The reviews, ratings and audience of each matched place.
-- uses: place_match, identified_reviews, reviewer_extract
SELECT place_id, title, count(review_id) AS reviews, count(rating) AS rated_reviews, avg(rating) AS mean_stars,
       avg((rating = 5)::INTEGER) AS five_star_share,
       coalesce(sum(likes_count) FILTER (likes_count > 0), 0)::BIGINT AS likes,
       count(DISTINCT reviewer_id) AS reviewers, count(*) FILTER (author.is_local_guide) AS guide_reviews,
       min(published_date) AS first_review, max(published_date) AS last_review
FROM place_match
LEFT JOIN identified_reviews USING (place_id)
LEFT JOIN reviewer_extract author USING (reviewer_id)
WHERE matched
GROUP BY place_id, title
