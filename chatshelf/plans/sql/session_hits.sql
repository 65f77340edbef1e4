-- uses: keyed_session_hits
SELECT author, created_at, words, hits FROM keyed_session_hits
