-- Each matched place's talk about, and rating of, each label.
-- uses: matched_reviews, review_topics, main_topics
SELECT place_id, label, count(*) FILTER (topic = label) AS main_reviews, avg(score) AS mean_score,
       avg(rating) FILTER (topic = label) AS mean_stars, count(*) FILTER (topic = label AND rating <= 2) AS complaints
FROM matched_reviews JOIN review_topics USING (review_id) JOIN main_topics USING (review_id)
GROUP BY place_id, label
