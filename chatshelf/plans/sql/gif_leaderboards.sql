-- uses: author_top_gifs, author_gif_uses
SELECT
    *,
    '<img src="' || gif_url.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
        || '" width="700">' AS markup
FROM author_top_gifs JOIN (SELECT author, count(*) AS distinct_gifs FROM author_gif_uses GROUP BY author) USING (author)
