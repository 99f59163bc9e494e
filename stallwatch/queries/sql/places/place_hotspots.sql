-- Density clusters, from the transitive closure of close cores.
-- uses: place_distances, located_places
WITH RECURSIVE close_pairs AS (SELECT place_id, other FROM place_distances WHERE metres <= 150),
cores AS (SELECT place_id FROM close_pairs GROUP BY place_id HAVING count(*) >= 2),
reached(place_id, core) AS (
    SELECT place_id, place_id FROM cores
    UNION
    SELECT other, core FROM reached JOIN cores USING (place_id) JOIN close_pairs USING (place_id)),
members AS (SELECT place_id, min(core) AS hotspot_id FROM reached GROUP BY place_id)
SELECT place_id, place_id IN (SELECT place_id FROM cores) AS is_core, hotspot_id,
       nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM located_places LEFT JOIN members USING (place_id)
