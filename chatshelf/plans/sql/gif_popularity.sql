-- uses: resolve_gif_links, author_gif_uses
SELECT gif_url, count(*) AS uses, count(DISTINCT link) AS links, count(DISTINCT author) AS authors, top_author
FROM resolve_gif_links
LEFT JOIN (
    SELECT gif_url, first(author ORDER BY uses DESC, author) AS top_author FROM author_gif_uses GROUP BY gif_url
) USING (gif_url)
WHERE gif_url IS NOT NULL
GROUP BY gif_url, top_author
