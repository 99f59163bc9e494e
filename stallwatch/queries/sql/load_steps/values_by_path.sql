-- A top-level, a nested and a listed value of each raw document.
-- uses: typed_place_fields, raw_entries
SELECT file_id, doc_index, place_id, latitude, longitude, stars AS first_stars
FROM typed_place_fields LEFT JOIN (SELECT * FROM raw_entries WHERE entry_index = 0) USING (file_id, doc_index)
