-- Reviews by guide status and experience of their authors.
-- uses: identified_reviews, reviewer_extract
SELECT author.is_local_guide,
       CASE WHEN author.reviewer_number_of_reviews < 10 THEN 'low'
            WHEN author.reviewer_number_of_reviews < 100 THEN 'medium'
            WHEN author.reviewer_number_of_reviews >= 100 THEN 'high' ELSE 'unknown' END AS experience,
       count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers, avg(rating) AS mean_stars,
       count(*) FILTER (processed NOT IN ('', 'None')) / count(*) AS text_share,
       avg(length(processed)) FILTER (processed NOT IN ('', 'None')) AS mean_length,
       count(*) FILTER (likes_count > 0) / count(*) AS liked_share
FROM identified_reviews JOIN reviewer_extract author USING (reviewer_id)
GROUP BY ALL
