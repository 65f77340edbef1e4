-- uses: keyed_sessions
SELECT author, content, created_at FROM keyed_sessions WHERE n_words >= 4
