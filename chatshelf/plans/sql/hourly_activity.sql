-- uses: kept_sessions
SELECT author, hour(created_at)::INTEGER AS hour_of_day, count(*) AS sessions
FROM kept_sessions
WHERE author IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
