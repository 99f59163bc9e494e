-- Each keyword's smoothed share since the event, over its share before.
-- uses: matched_reviews, review_keywords
WITH used AS (
    SELECT review_id, keyword, published_date < '2022-06-01' AS early
    FROM matched_reviews JOIN review_keywords USING (review_id)
    WHERE published_date IS NOT NULL AND keyword IS NOT NULL)
SELECT *, ((reviews_after + 1) / (SELECT count(DISTINCT review_id) + 2 FROM used WHERE NOT early))
          / ((reviews_before + 1) / (SELECT count(DISTINCT review_id) + 2 FROM used WHERE early)) AS ratio
FROM (SELECT keyword, count(*) FILTER (early) AS reviews_before, count(*) FILTER (NOT early) AS reviews_after
      FROM used GROUP BY keyword HAVING count(*) >= 5)
