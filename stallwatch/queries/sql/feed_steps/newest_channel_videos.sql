-- Every channel's fifty newest videos on the subject.
-- uses: current_videos
SELECT video_id, published_at, channel_id, title, description, channel_title,
       row_number() OVER (PARTITION BY channel_id ORDER BY published DESC, video_id)::INTEGER AS channel_rank
FROM current_videos
WHERE published >= '2022-06-01' AND on_subject
QUALIFY channel_rank <= 50
