-- uses: keyed_prepared_sessions
SELECT content, author, created_at FROM keyed_prepared_sessions
