-- Every document as a typed place row.
SELECT crawl_id, crawled_at, place_id, title, category_name, city, country_code, address, located_in,
       neighborhood, street,
       CASE WHEN regexp_full_match(postal_code, ' *[0-9]{1,18} *')
            THEN trim(postal_code, ' ')::BIGINT END AS postal_code,
       location.lat AS latitude, location.lng AS longitude, replace(phone, ' ', '') AS phone, reviews_count, url
FROM place_docs
