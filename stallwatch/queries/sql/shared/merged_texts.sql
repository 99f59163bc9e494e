-- The cleaned texts of the merged reviews.
-- uses: review_merge_new_crawl
SELECT review_id,
       CASE WHEN NOT starts_with(text, '(Tran') THEN text
            ELSE regexp_replace(substr(text, 24), '(?s)\n\n\(Original\).*|.$', '') END AS processed
FROM review_merge_new_crawl
WHERE processed <> 'None'
