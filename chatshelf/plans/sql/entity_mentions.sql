-- uses: keyed_sessions, session_mentions
SELECT author, created_at, entity FROM keyed_sessions JOIN session_mentions USING (session_id)
