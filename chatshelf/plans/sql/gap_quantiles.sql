-- uses: message_pauses
SELECT
    author,
    n_gaps,
    min(pause) FILTER (rank >= 0.5 * n_gaps) AS p50,
    min(pause) FILTER (rank >= 0.9 * n_gaps) AS p90,
    min(pause) FILTER (rank >= 0.99 * n_gaps) AS p99
FROM (
    SELECT *, row_number() OVER (PARTITION BY author ORDER BY pause) AS rank, count(*) OVER (PARTITION BY author) AS n_gaps
    FROM message_pauses
    WHERE pause IS NOT NULL
)
GROUP BY author, n_gaps
