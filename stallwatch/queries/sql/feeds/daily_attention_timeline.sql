-- Interest, mentions and reviews for every day since the event.
-- uses: trend_report, media_mentions, matched_reviews, all_polls
SELECT day,
       (SELECT interest FROM trend_report WHERE country = 'SG' AND trend_date::DATE = day) AS interest_sg,
       (SELECT interest FROM trend_report WHERE country = 'MY' AND trend_date::DATE = day) AS interest_my,
       (SELECT count(*) FROM media_mentions WHERE medium = 'news' AND published::DATE = day) AS articles,
       (SELECT count(*) FROM media_mentions WHERE medium = 'video' AND published::DATE = day) AS videos,
       (SELECT count(*) FROM matched_reviews WHERE published_date::DATE = day) AS reviews,
       (SELECT avg(rating) FROM matched_reviews WHERE published_date::DATE = day) AS mean_stars,
       (SELECT count(*) FROM media_mentions WHERE published::DATE BETWEEN DATE '2022-06-01' AND day) AS mentions_to_date
FROM (SELECT unnest(generate_series(TIMESTAMP '2022-06-01', max(polled_at), INTERVAL 1 DAY))::DATE AS day
      FROM all_polls)
