-- Every visit once.
-- uses: place_visits
SELECT DISTINCT * FROM place_visits
