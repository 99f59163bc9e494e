-- The identified reviews of places that serve the dish.
-- uses: identified_reviews, place_match
SELECT * FROM identified_reviews WHERE place_id IN (SELECT place_id FROM place_match WHERE matched)
