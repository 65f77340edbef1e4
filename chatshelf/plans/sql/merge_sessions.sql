-- uses: keyed_sessions
SELECT author, content, started_at, created_at, n_messages FROM keyed_sessions
