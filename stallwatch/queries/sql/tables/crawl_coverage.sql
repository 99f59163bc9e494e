-- Collected against shown reviews per place.
-- uses: place_extract, identified_reviews
SELECT place_id, documents, last_crawled_at, reviews_count AS shown_reviews,
       coalesce(collected, 0) AS collected_reviews,
       CASE WHEN shown_reviews <= collected_reviews THEN 0
            ELSE shown_reviews - collected_reviews END AS missing_reviews,
       CASE WHEN shown_reviews > 0 THEN collected_reviews / shown_reviews END AS coverage
FROM place_extract
JOIN (SELECT place_id, count(DISTINCT crawl_id) AS documents, max(crawled_at) AS last_crawled_at
      FROM place_docs GROUP BY ALL) USING (place_id)
LEFT JOIN (SELECT place_id, count(*) AS collected FROM identified_reviews GROUP BY ALL) USING (place_id)
