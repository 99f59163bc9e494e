-- Each place's newest visit.
SELECT DISTINCT ON (place_id) place_id, crawl_id, crawled_at FROM place_docs ORDER BY crawled_at DESC, crawl_id DESC
