-- Each text's main topic and its scores side by side.
-- uses: main_topics, review_topics
SELECT main.review_id, topic,
       max(score) FILTER (label = 'price') AS price, max(score) FILTER (label = 'portion') AS portion,
       max(score) FILTER (label = 'taste') AS taste, max(score) FILTER (label = 'service') AS service
FROM main_topics main JOIN review_topics scored ON scored.review_id IS NOT DISTINCT FROM main.review_id
GROUP BY ALL
