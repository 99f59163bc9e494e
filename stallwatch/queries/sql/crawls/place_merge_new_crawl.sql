-- The stored and delivered places merged and flagged anew, with the action on each.
-- uses: delivered_places, place_match, review_merge_new_crawl
WITH merged AS (
    SELECT * FROM delivered_places WHERE place_id IS NOT NULL
    UNION ALL
    SELECT * EXCLUDE (matched) FROM place_match ANTI JOIN delivered_places USING (place_id)),
flagged AS (
    SELECT *, coalesce(contains(lower(title), 'chicken') AND contains(lower(title), 'rice'), false)
              OR EXISTS (SELECT 1 FROM review_merge_new_crawl r
                         WHERE r.place_id = merged.place_id AND contains(lower(r.text), 'chicken rice')) AS matched
    FROM merged)
SELECT flagged.*, old.matched AS was_matched,
       CASE WHEN old.place_id IS NULL THEN 'inserted' WHEN flagged IS DISTINCT FROM old THEN 'updated'
            ELSE 'kept' END AS action
FROM flagged LEFT JOIN place_match old ON old.place_id = flagged.place_id
