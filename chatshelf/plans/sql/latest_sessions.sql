-- uses: kept_sessions
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, author NULLS LAST, content)::INTEGER AS place, *
FROM kept_sessions
QUALIFY place <= 100
