-- The typed place fields of every raw document.
-- uses: raw_documents, raw_fields
SELECT file_id, doc_index,
       max(as_text) FILTER (path = 'place.placeId') AS place_id,
       max(as_text) FILTER (path = 'place.title') AS title,
       max(as_text) FILTER (path = 'place.categoryName') AS category_name,
       max(as_text) FILTER (path = 'place.city') AS city,
       max(as_text) FILTER (path = 'place.countryCode') AS country_code,
       max(as_text) FILTER (path = 'place.address') AS address,
       max(as_text) FILTER (path = 'place.locatedIn') AS located_in,
       max(as_text) FILTER (path = 'place.neighborhood') AS neighborhood,
       max(as_text) FILTER (path = 'place.street') AS street,
       max(as_text) FILTER (path = 'place.postalCode') AS postal_code,
       max(as_double) FILTER (path = 'location.lat') AS latitude,
       max(as_double) FILTER (path = 'location.lng') AS longitude,
       max(as_text) FILTER (path = 'place.phone') AS phone,
       max(as_integer) FILTER (path = 'place.reviewsCount') AS reviews_count,
       max(as_text) FILTER (path = 'place.url') AS url
FROM raw_documents LEFT JOIN (SELECT *, scope || '.' || key_name AS path FROM raw_fields) USING (file_id, doc_index)
GROUP BY file_id, doc_index
