-- uses: prepared_words, resolve_gif_links
SELECT
    author,
    (SELECT count(gif_url) FROM resolve_gif_links WHERE author = authors.author) AS gif_uses,
    (SELECT count(word) FROM prepared_words WHERE author = authors.author) AS words,
    (SELECT count(DISTINCT gif_url) FROM resolve_gif_links WHERE author = authors.author) AS distinct_gifs,
    (SELECT count(DISTINCT word) FROM prepared_words WHERE author = authors.author) AS distinct_words
FROM (SELECT DISTINCT author FROM messages WHERE author IS NOT NULL) AS authors
