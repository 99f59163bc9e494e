-- The places with their dish flag.
-- uses: review_extract, place_extract
SELECT p.*,
       coalesce(contains(lower(title), 'chicken') AND contains(lower(title), 'rice'), false)
       OR EXISTS (SELECT 1 FROM review_extract r
                  WHERE r.place_id = p.place_id AND contains(lower(r.text), 'chicken rice')) AS matched
FROM place_extract p
WHERE place_id IS NOT NULL
