-- uses: author_gif_uses
SELECT author, row_number() OVER (PARTITION BY author ORDER BY uses DESC, gif_url)::INTEGER AS place, gif_url, uses
FROM author_gif_uses
QUALIFY place <= 20
