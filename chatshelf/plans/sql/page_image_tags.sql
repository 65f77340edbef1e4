-- uses: link_targets
SELECT
    url,
    '<img src="' || gif_url.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
        || '" width="700">' AS markup
FROM link_targets
