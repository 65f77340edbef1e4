-- uses: prepare_sessions
SELECT nullif(content, '') AS content, nullif(author, '') AS author, created_at FROM prepare_sessions
