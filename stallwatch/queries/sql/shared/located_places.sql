-- The matched places with a usable location, in radians.
-- uses: place_match
SELECT place_id, radians(latitude) AS north, radians(longitude) AS east
FROM place_match
WHERE matched AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
