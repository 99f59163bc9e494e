-- Listings of one business, from the transitive closure of their links.
-- uses: place_extract
WITH RECURSIVE listings AS (
    SELECT place_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, postal_code, trim(lower(title), ' ') AS name
    FROM place_extract WHERE place_id IS NOT NULL),
links AS (
    SELECT a.place_id, b.place_id AS other FROM listings a JOIN listings b USING (digits) WHERE length(digits) >= 7
    UNION
    SELECT a.place_id, b.place_id FROM listings a JOIN listings b USING (postal_code, name) WHERE name <> ''),
reached(place_id, origin) AS (
    SELECT place_id, place_id FROM listings
    UNION
    SELECT other, origin FROM reached JOIN links USING (place_id) WHERE origin < other)
SELECT place_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY place_id
