-- The dollar amounts from 1 to 50 in the dated reviews of matched places.
-- uses: matched_reviews
SELECT * FROM (
    SELECT review_id, place_id, published_date,
           unnest(regexp_extract_all(processed, '\$([0-9]+(\.[0-9]{1,2})?)', 1))::DOUBLE AS price
    FROM matched_reviews)
WHERE published_date IS NOT NULL AND price BETWEEN 1 AND 50
