-- uses: gif_link_candidates, link_targets
SELECT id, author, link, gif_url FROM gif_link_candidates LEFT JOIN link_targets ON link = url
