-- Reviews and complaints per day and main topic.
-- uses: identified_reviews, main_topics
SELECT published_date::DATE AS review_date, topic, count(*) AS reviews, count(*) FILTER (rating <= 2) AS complaints,
       avg(rating) AS mean_stars
FROM identified_reviews JOIN main_topics USING (review_id)
WHERE published_date IS NOT NULL
GROUP BY ALL
