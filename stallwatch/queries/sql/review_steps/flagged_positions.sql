-- Each place's position and flag.
-- uses: place_match
SELECT place_id, latitude, longitude, matched FROM place_match
