-- Each main topic's share per month and dish flag.
-- uses: identified_reviews, main_topics, place_match
WITH shares AS (
    SELECT date_trunc('month', published_date)::DATE AS month, matched, listed.topic,
           count(*) FILTER (main.topic = listed.topic) AS reviews, avg((main.topic = listed.topic)::INTEGER) AS share,
           avg(rating) FILTER (main.topic = listed.topic) AS mean_stars
    FROM identified_reviews
    JOIN main_topics main USING (review_id)
    JOIN place_match USING (place_id)
    JOIN unnest(['price', 'portion', 'taste', 'service', 'none']) AS listed(topic) ON true
    WHERE published_date IS NOT NULL
    GROUP BY ALL)
SELECT now.month, now.matched, now.topic, now.reviews, now.share, earlier.share AS previous_share, now.mean_stars
FROM shares now
LEFT JOIN shares earlier
    ON earlier.matched = now.matched AND earlier.topic = now.topic AND earlier.month = now.month - INTERVAL 1 MONTH
