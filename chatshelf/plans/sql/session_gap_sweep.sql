-- uses: message_pauses
WITH gaps AS (SELECT unnest([300, 600, 1200, 1800, 3600]) AS gap_seconds),
numbered AS (
    SELECT
        *,
        count_if(coalesce(pause > gap_seconds, true)) OVER (PARTITION BY gap_seconds, author ORDER BY place) AS session_no
    FROM (SELECT *, unnest((SELECT list(gap_seconds) FROM gaps)) AS gap_seconds FROM message_pauses)
),
sizes AS (
    SELECT gap_seconds, count(*) AS n_messages, sum(n_words) AS n_words FROM numbered GROUP BY gap_seconds, author, session_no
)
SELECT
    gap_seconds,
    count(n_messages) AS sessions,
    count(*) FILTER (n_words >= 4) AS kept_sessions,
    coalesce(max(n_messages), 0) AS max_messages
FROM gaps LEFT JOIN sizes USING (gap_seconds)
GROUP BY gap_seconds
