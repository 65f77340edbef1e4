-- uses: keyed_prepared_sessions, session_mentions
SELECT author, created_at, content, coalesce(entities, []) AS entities
FROM keyed_prepared_sessions
LEFT JOIN (SELECT session_id, list(entity ORDER BY word_no) AS entities FROM session_mentions GROUP BY ALL) USING (session_id)
