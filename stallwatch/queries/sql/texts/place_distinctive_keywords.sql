-- Each place's ten keywords with the highest TF-IDF.
-- uses: review_keywords, identified_reviews
WITH counted AS (
    SELECT place_id, keyword, count(*) AS reviews, count(*) OVER (PARTITION BY keyword) AS places
    FROM review_keywords JOIN identified_reviews USING (review_id)
    WHERE keyword IS NOT NULL AND place_id IS NOT NULL
    GROUP BY place_id, keyword)
SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY round(score, 9) DESC, keyword)::INTEGER AS rank,
       keyword, reviews, places, score
FROM (SELECT *, reviews * ln(1 + (SELECT count(DISTINCT place_id) FROM counted) / places) AS score FROM counted)
QUALIFY rank <= 10
