-- uses: keyed_sessions
SELECT author, created_at, n_messages, row_number() OVER (ORDER BY created_at DESC NULLS LAST, author NULLS LAST) AS place
FROM keyed_sessions
