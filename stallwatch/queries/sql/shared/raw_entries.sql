-- The typed fields of every raw review entry.
-- uses: raw_objects, raw_fields
SELECT file_id, doc_index, entry_index,
       max(as_text) FILTER (key_name = 'reviewId') AS review_id,
       max(as_text) FILTER (key_name = 'publishedAtDate') AS published_at_date,
       max(as_integer) FILTER (key_name = 'stars') AS stars,
       max(as_text) FILTER (key_name = 'text') AS text,
       max(as_integer) FILTER (key_name = 'likesCount') AS likes_count,
       max(as_text) FILTER (key_name = 'reviewerId') AS reviewer_id,
       max(as_boolean) FILTER (key_name = 'isLocalGuide') AS is_local_guide,
       max(as_integer) FILTER (key_name = 'reviewerNumberOfReviews') AS reviewer_number_of_reviews
FROM raw_objects LEFT JOIN raw_fields USING (file_id, doc_index, scope, entry_index)
WHERE scope = 'review'
GROUP BY file_id, doc_index, entry_index
