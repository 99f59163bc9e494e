-- Every occurrence of a word in a cleaned text.
-- uses: review_texts
SELECT review_id, unnest(regexp_extract_all(lower(processed), '[\p{L}\p{N}_]{2,}')) AS term FROM review_texts
