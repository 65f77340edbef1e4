-- uses: page_preview_images
SELECT url, gif_url, fetched_at
FROM (SELECT DISTINCT url FROM link_pages) LEFT JOIN page_preview_images USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, gif_url NULLS LAST) = 1
