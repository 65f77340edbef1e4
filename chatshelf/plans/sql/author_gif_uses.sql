-- uses: resolve_gif_links
SELECT author, gif_url, count(*) AS uses FROM resolve_gif_links WHERE author IS NOT NULL AND gif_url IS NOT NULL GROUP BY ALL
