-- The haversine distance between every two located places that are at most 300 metres apart.
-- uses: located_places
SELECT a.place_id, b.place_id AS other,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin((a.north - b.north) / 2), 2)
           + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) AS metres
FROM located_places a JOIN located_places b ON a.place_id <> b.place_id
WHERE metres <= 300
