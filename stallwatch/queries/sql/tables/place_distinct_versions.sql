-- Every distinct typed place row.
-- uses: place_visits
SELECT DISTINCT * EXCLUDE (crawl_id, crawled_at) FROM place_visits
