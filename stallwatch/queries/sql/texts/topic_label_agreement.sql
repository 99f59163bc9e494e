-- The confusion table of hand and scored topics.
-- uses: hand_topics, main_topics
SELECT hand_topic, topic AS scored_topic, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY hand_topic) AS share_of_hand,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share_of_scored
FROM hand_topics JOIN main_topics USING (review_id)
GROUP BY hand_topic, topic
