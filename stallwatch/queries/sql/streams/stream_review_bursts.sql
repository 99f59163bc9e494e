-- Sittings of three or more posts, each within 30 minutes of the one before.
-- uses: review_entries
WITH posts AS (
    SELECT DISTINCT reviewer_id, review_id, published_date AS posted FROM review_entries
    WHERE reviewer_id IS NOT NULL AND review_id IS NOT NULL AND published_date IS NOT NULL),
marked AS (
    SELECT *, posted > lag(posted) OVER (PARTITION BY reviewer_id ORDER BY posted) + INTERVAL 30 MINUTE AS opens
    FROM posts)
SELECT reviewer_id, min(posted) AS first_post, max(posted) AS last_post, count(*) AS posts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY reviewer_id ORDER BY posted) AS sitting FROM marked)
GROUP BY reviewer_id, sitting
HAVING count(*) >= 3
