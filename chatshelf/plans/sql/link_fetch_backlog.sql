-- uses: gif_link_candidates
SELECT
    link,
    count(*) AS uses,
    (SELECT count(DISTINCT fetched_at) FROM link_pages WHERE url = link) AS attempts,
    (SELECT max(fetched_at) FROM link_pages WHERE url = link) AS last_attempt
FROM gif_link_candidates
WHERE link IS NOT NULL AND link NOT IN (SELECT url FROM link_pages WHERE http_status = 200)
GROUP BY link
