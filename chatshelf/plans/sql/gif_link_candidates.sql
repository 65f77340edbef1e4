-- uses: messages_about_gifs
SELECT id, author, nullif(regexp_extract(content, 'https?://gifs\.example/[^${space}]+'), '') AS link
FROM messages_about_gifs
