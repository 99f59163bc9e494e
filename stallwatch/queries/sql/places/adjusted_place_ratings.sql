-- Place and author effects fitted in turn. Odd steps are places, so step 19 is the tenth fit.
-- uses: identified_reviews
WITH RECURSIVE rated AS (
    SELECT place_id, reviewer_id, rating, avg(rating) OVER () AS overall
    FROM identified_reviews WHERE rating IS NOT NULL AND place_id IS NOT NULL AND reviewer_id IS NOT NULL),
sides AS (
    SELECT 0 AS turn, reviewer_id AS node, place_id AS fitted, rating - overall AS excess FROM rated
    UNION ALL
    SELECT 1, place_id, reviewer_id, rating - overall FROM rated),
effects(step, node, effect) AS (
    SELECT DISTINCT 0, reviewer_id, 0::DOUBLE FROM rated
    UNION ALL
    SELECT step + 1, fitted, sum(excess - effect) / (count(*) + 5)
    FROM effects JOIN sides USING (node) WHERE turn = step % 2 AND step < 19 GROUP BY step, fitted)
SELECT place_id, count(*) AS ratings, avg(rating) AS mean_stars, max(overall + effect) AS adjusted_stars
FROM rated JOIN effects ON node = place_id AND step = 19
GROUP BY place_id
