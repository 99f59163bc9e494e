-- The reviewer table under dashboard names.
-- uses: reviewer_extract
SELECT reviewer_id AS REVIEWERID, is_local_guide AS ISLOCALGUIDE, reviewer_number_of_reviews AS REVIEWERNUMBEROFREVIEWS
FROM reviewer_extract
