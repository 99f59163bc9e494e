-- Each place's flag, supporting reviews and latest visit.
-- uses: review_extract, place_match
SELECT place_id, title, matched,
       (SELECT count(*) FROM review_extract r
        WHERE r.place_id = p.place_id AND contains(lower(text), 'chicken rice')) AS review_hits,
       (SELECT max(crawled_at) FROM place_docs d WHERE d.place_id = p.place_id) AS last_crawled_at
FROM place_match p
