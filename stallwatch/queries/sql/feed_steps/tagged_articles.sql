-- The mentions that are articles.
-- uses: media_mentions
SELECT * FROM media_mentions WHERE medium = 'news'
