-- The twenty words outside each topic's lexicon with the highest shrunk share of that hand label.
-- uses: keyword_candidates, hand_topics
WITH labelled AS (SELECT hand_topic AS topic, term FROM keyword_candidates JOIN hand_topics USING (review_id)),
scored AS (
    SELECT *, topic_reviews / (reviews + 10) AS reliability
    FROM (SELECT topic, term, count(*) AS topic_reviews FROM labelled GROUP BY ALL)
    JOIN (SELECT term, count(*) AS reviews FROM labelled GROUP BY ALL) USING (term)
    ANTI JOIN topic_lexicon USING (topic, term))
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(reliability, 9) DESC, term)::INTEGER AS rank,
       term, topic_reviews, reviews, reliability
FROM scored
QUALIFY rank <= 20
