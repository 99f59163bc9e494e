-- How many documents and entries break each rule.
-- uses: review_entries
WITH of_documents AS (
    SELECT count(*) AS checked,
           count(*) FILTER (place_id IS NULL) AS place_id_missing,
           count(*) FILTER (title IS NULL OR trim(title, ' ') = '') AS title_missing,
           count(*) FILTER (NOT regexp_full_match(postal_code, ' *[0-9]{1,18} *')) AS postal_code_bad,
           count(*) FILTER ((abs(location.lat) <= 90 AND abs(location.lng) <= 180
                             AND (location.lat <> 0 OR location.lng <> 0)) IS NOT TRUE) AS location_bad
    FROM place_docs),
of_entries AS (
    SELECT count(*) AS checked,
           count(*) FILTER (review_id IS NULL) AS review_id_missing,
           count(*) FILTER (reviewer_id IS NULL) AS reviewer_id_missing,
           count(*) FILTER (published_date IS NULL) AS date_bad,
           count(*) FILTER (published_date > crawled_at) AS date_after_crawl,
           count(*) FILTER (stars IS NULL OR stars NOT BETWEEN 1 AND 5) AS stars_bad
    FROM review_entries)
SELECT rule, checked, failed, failed / nullif(checked, 0) AS failed_share
FROM (SELECT * FROM of_documents UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked))))
      UNION ALL
      SELECT * FROM of_entries UNPIVOT (failed FOR rule IN (COLUMNS(* EXCLUDE (checked)))))
