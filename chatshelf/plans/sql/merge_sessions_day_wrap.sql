-- uses: message_pauses
SELECT
    author,
    string_agg(content, ' ' ORDER BY place) AS content,
    min(created_at) AS started_at,
    max(created_at) AS created_at,
    count(*) AS n_messages
FROM (
    SELECT *, count_if(coalesce(pause % 86400 > 1200, true)) OVER (PARTITION BY author ORDER BY place) AS session_no
    FROM message_pauses
)
GROUP BY author, session_no
