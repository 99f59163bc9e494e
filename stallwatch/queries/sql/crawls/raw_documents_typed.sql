-- Each raw document with each of its entries.
-- uses: typed_place_fields, raw_entries
SELECT file_id, doc_index, entry_index, place.* EXCLUDE (file_id, doc_index),
       entry.* EXCLUDE (file_id, doc_index, entry_index)
FROM typed_place_fields place LEFT JOIN raw_entries entry USING (file_id, doc_index)
