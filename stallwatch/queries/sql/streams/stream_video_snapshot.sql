-- The fifty newest videos on the subject in each channel's newest response.
-- uses: video_copies
SELECT polled_channel AS channel_id, video_id, published_at, title, description,
       row_number() OVER (PARTITION BY polled_channel ORDER BY published DESC, video_id)::INTEGER AS channel_rank,
       poll_id
FROM (SELECT * FROM video_copies
      WHERE poll_id IN (SELECT first(poll_id ORDER BY polled_at DESC, poll_id DESC)
                        FROM video_polls WHERE result_items IS NOT NULL GROUP BY channel_id)
      QUALIFY row_number() OVER (PARTITION BY poll_id, video_id ORDER BY position) = 1)
WHERE published >= '2022-06-01' AND on_subject
QUALIFY channel_rank <= 50
