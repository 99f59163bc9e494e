-- Each rater's latest valid label of a review against that of every other rater of it.
-- uses: topic_names
WITH verdicts AS (
    SELECT review_id, rater, first(label ORDER BY labelled_at DESC, label) AS label
    FROM topic_labels JOIN topic_names ON label = trim(lower(topic), ' ')
    WHERE rater IS NOT NULL
    GROUP BY review_id, rater)
SELECT own.rater, count(DISTINCT own.review_id) AS reviews, count(other.rater) AS comparisons,
       count(*) FILTER (own.label = other.label) AS agreements, agreements / nullif(comparisons, 0) AS agreement
FROM verdicts own LEFT JOIN verdicts other ON other.review_id = own.review_id AND other.rater <> own.rater
GROUP BY own.rater
