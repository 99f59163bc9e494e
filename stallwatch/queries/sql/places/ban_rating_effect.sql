-- Per country, the mean change in rating of matched places less that of the others.
-- uses: identified_reviews, place_match
WITH changes AS (
    SELECT country_code, matched,
           avg(rating) FILTER (published_date >= '2022-06-01')
           - avg(rating) FILTER (published_date < '2022-06-01') AS change
    FROM identified_reviews JOIN place_match USING (place_id)
    GROUP BY place_id, country_code, matched)
SELECT country_code, count(*) FILTER (matched) AS matched_places, count(*) FILTER (NOT matched) AS control_places,
       avg(change) FILTER (matched) AS matched_change, avg(change) FILTER (NOT matched) AS control_change,
       matched_change - control_change AS effect,
       sqrt(var_samp(change) FILTER (matched) / matched_places
            + var_samp(change) FILTER (NOT matched) / control_places) AS standard_error
FROM changes
WHERE change IS NOT NULL
GROUP BY country_code
