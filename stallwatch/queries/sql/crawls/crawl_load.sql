-- Each raw document's place id and number of review elements.
-- uses: raw_documents
SELECT file_id, doc_index, CASE WHEN json_type(src, '$.placeId') = 'VARCHAR' THEN src ->> '$.placeId' END AS place_id,
       coalesce(json_array_length(src, '$.reviews'), 0)::INTEGER AS review_elements
FROM raw_documents
