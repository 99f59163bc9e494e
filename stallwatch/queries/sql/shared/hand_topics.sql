-- Each labelled review's latest valid label.
-- uses: topic_names
SELECT review_id, trim(lower(topic), ' ') AS hand_topic, labelled_at
FROM topic_labels
WHERE trim(lower(topic), ' ') IN (SELECT label FROM topic_names)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY labelled_at DESC, hand_topic) = 1
