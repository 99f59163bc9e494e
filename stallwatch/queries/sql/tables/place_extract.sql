-- Each place's newest typed row.
-- uses: place_visits
SELECT * EXCLUDE (crawl_id, crawled_at)
FROM place_visits
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY crawled_at DESC, crawl_id DESC) = 1
