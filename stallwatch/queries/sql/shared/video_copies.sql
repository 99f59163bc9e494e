-- Every video item with an id and a snippet, with its parsed time and whether it is on the subject.
SELECT video_id, snippet.* EXCLUDE (thumbnails), polled_channel, poll_id, polled_at, position,
       CASE WHEN regexp_full_match(snippet.published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
            THEN try_cast(rtrim(snippet.published_at, 'Z') AS TIMESTAMP) END AS published,
       lower(concat(snippet.title, ' ', snippet.description)) AS searched,
       contains(searched, 'chicken') AND regexp_matches(searched, 'ban|export|price') AS on_subject
FROM (SELECT *, item.id.kind AS kind, item.id.video_id AS video_id, item.snippet AS snippet
      FROM (SELECT poll_id, polled_at, channel_id AS polled_channel, unnest(result_items) AS item,
                   generate_subscripts(result_items, 1)::INTEGER - 1 AS position
            FROM video_polls))
WHERE kind = 'video' AND video_id IS NOT NULL AND snippet IS NOT NULL
