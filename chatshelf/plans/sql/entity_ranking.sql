-- uses: session_mentions
SELECT entity, count(*) AS mentions, row_number() OVER (ORDER BY count(*) DESC, entity) AS place
FROM session_mentions
GROUP BY entity
