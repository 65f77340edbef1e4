-- uses: scored_sessions, keyed_session_hits
WITH months AS (
    SELECT
        author,
        date_trunc('month', created_at)::DATE AS month_start,
        count(*) AS sessions,
        sum(hits) / nullif(sum(words), 0) AS profanity_rate,
        count(*) FILTER (sentiment = 1) / count(*) AS positive_share,
        count(*) FILTER (sentiment = 2) / count(*) AS negative_share
    FROM scored_sessions JOIN keyed_session_hits USING (session_id, author, created_at)
    GROUP BY ALL
)
SELECT months.*, earlier.negative_share AS previous_negative_share
FROM months
LEFT JOIN months AS earlier ON earlier.author = months.author AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
