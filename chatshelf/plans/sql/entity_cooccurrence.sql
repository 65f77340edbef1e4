-- uses: session_mentions
WITH present AS (
    SELECT session_id, entity, count(*) OVER (PARTITION BY entity) AS sessions FROM session_mentions GROUP BY session_id, entity
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS together, together / (a.sessions + b.sessions - together) AS overlap
FROM present AS a JOIN present AS b ON a.session_id = b.session_id AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.sessions, b.sessions
