-- The twenty reviews with the highest cosine to each search text.
-- uses: review_vectors, identified_reviews
WITH words AS (
    SELECT DISTINCT search_text, unnest(string_split(search_text, ' ')) AS term
    FROM unnest(['frozen chicken shortage', 'expensive small portion', 'friendly fast service']) AS asked(search_text)),
questions AS (
    SELECT search_text, list(mean ORDER BY axis) AS question
    FROM (SELECT search_text, axis, avg(part) AS mean
          FROM (SELECT search_text, unnest(embedding) AS part, generate_subscripts(embedding, 1) AS axis
                FROM words JOIN term_vectors USING (term) ANTI JOIN stop_words USING (term))
          GROUP BY ALL)
    GROUP BY search_text),
scored AS (
    SELECT search_text, review_id, place_id,
           coalesce(list_dot_product(question, vector) / nullif(sqrt(
               list_dot_product(question, question) * list_dot_product(vector, vector)), 0), 0) AS similarity
    FROM review_vectors JOIN identified_reviews USING (review_id) JOIN questions ON true)
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY round(similarity, 9) DESC, review_id)::INTEGER AS rank,
       review_id, place_id, similarity
FROM scored
QUALIFY rank <= 20
