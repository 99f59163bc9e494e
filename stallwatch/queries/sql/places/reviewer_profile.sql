-- Each author's activity, beside everyone else's ratings of the same places.
-- uses: identified_reviews, place_match, reviewer_extract
WITH placed AS (SELECT * FROM identified_reviews JOIN place_match USING (place_id)),
others AS (
    SELECT own.reviewer_id, avg(other.rating) AS place_mean
    FROM (SELECT DISTINCT reviewer_id, place_id FROM placed WHERE rating IS NOT NULL) own
    JOIN placed other ON other.place_id = own.place_id AND other.reviewer_id IS DISTINCT FROM own.reviewer_id
    GROUP BY own.reviewer_id, own.place_id)
SELECT reviewer_id, author.is_local_guide, count(review_id) AS reviews, count(DISTINCT place_id) AS places,
       count(DISTINCT place_id) FILTER (matched) AS matched_places, avg(rating) AS mean_stars,
       max(others_mean) AS others_mean_stars, max(published_date) AS last_review
FROM reviewer_extract author
LEFT JOIN placed USING (reviewer_id)
LEFT JOIN (SELECT reviewer_id, avg(place_mean) AS others_mean FROM others GROUP BY ALL) USING (reviewer_id)
WHERE reviewer_id IS NOT NULL
GROUP BY reviewer_id, author.is_local_guide
