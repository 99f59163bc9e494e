-- Keywords that share at least five reviews, with their lift.
-- uses: review_keywords
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS reviews
    FROM review_keywords WHERE review_id IS NOT NULL AND keyword IS NOT NULL)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together,
       a.reviews AS reviews_a, b.reviews AS reviews_b,
       count(*) * (SELECT count(DISTINCT review_id) FROM used) / (a.reviews * b.reviews) AS lift
FROM used a JOIN used b ON a.review_id = b.review_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.reviews, b.reviews
HAVING count(*) >= 5
