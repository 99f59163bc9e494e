-- Ten iterations of PageRank between places and authors, restarting at matched places.
-- uses: identified_reviews, place_match
WITH RECURSIVE links AS (
    SELECT DISTINCT place_id, reviewer_id FROM identified_reviews
    WHERE place_id IS NOT NULL AND reviewer_id IS NOT NULL),
authors AS (SELECT reviewer_id, count(*) AS places FROM links GROUP BY reviewer_id),
linked AS (
    SELECT place_id, matched, count(*) AS reviewers,
           CASE WHEN matched THEN 1 / count(*) FILTER (matched) OVER () ELSE 0 END AS start
    FROM links JOIN place_match USING (place_id) GROUP BY place_id, matched),
scores(step, place_id, score) AS (
    SELECT 0, place_id, start FROM linked
    UNION ALL
    SELECT step + 1, place_id, 0.15 * start + 0.85 * sum(received / places)
    FROM (SELECT step, reviewer_id, sum(score / reviewers) AS received
          FROM scores JOIN linked USING (place_id) JOIN links USING (place_id) WHERE step < 10 GROUP BY ALL)
    JOIN authors USING (reviewer_id) JOIN links USING (reviewer_id) JOIN linked USING (place_id)
    GROUP BY step, place_id, start)
SELECT place_id, matched, reviewers, score FROM linked JOIN scores USING (place_id) WHERE step = 10
