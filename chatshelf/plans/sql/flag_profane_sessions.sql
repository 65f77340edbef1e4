-- uses: keyed_session_hits
SELECT * EXCLUDE (session_id) FROM keyed_session_hits WHERE hits > 0
