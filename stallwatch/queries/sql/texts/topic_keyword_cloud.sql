-- The twenty most common keywords per topic and mood at matched places.
-- uses: matched_reviews, main_topics, review_keywords
SELECT topic, mood, row_number() OVER (PARTITION BY topic, mood ORDER BY reviews DESC, keyword)::INTEGER AS rank,
       keyword, reviews
FROM (SELECT topic, CASE WHEN rating <= 2 THEN 'negative' WHEN rating = 3 THEN 'neutral' ELSE 'positive' END AS mood,
             keyword, count(*) AS reviews
      FROM matched_reviews JOIN main_topics USING (review_id) JOIN review_keywords USING (review_id)
      WHERE rating IS NOT NULL AND keyword IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 20
