-- The number and the nearest of each located place's competitors.
-- uses: located_places, place_distances
SELECT place_id, count(other) AS competitors, first(other ORDER BY round(metres, 3), other) AS nearest_place_id,
       first(metres ORDER BY round(metres, 3), other) AS nearest_metres
FROM located_places LEFT JOIN place_distances USING (place_id)
GROUP BY place_id
