-- Each place's newest typed row in the delivery.
-- uses: typed_place_fields
SELECT * EXCLUDE (file_id, doc_index, landed_at) REPLACE (
           CASE WHEN regexp_full_match(postal_code, ' *[0-9]{1,18} *')
                THEN trim(postal_code, ' ')::BIGINT END AS postal_code,
           replace(phone, ' ', '') AS phone)
FROM typed_place_fields JOIN (SELECT file_id, landed_at FROM crawl_files) USING (file_id)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY landed_at DESC, file_id DESC, doc_index DESC) = 1
