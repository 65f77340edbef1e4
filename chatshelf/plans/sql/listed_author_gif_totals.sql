-- uses: resolve_gif_links
SELECT
    author,
    count(id) AS candidates,
    count(link) AS linked,
    count(gif_url) AS resolved,
    count(DISTINCT gif_url) AS distinct_gifs
FROM (SELECT 'user' || range AS author FROM range(1, 10)) LEFT JOIN resolve_gif_links USING (author)
GROUP BY author
