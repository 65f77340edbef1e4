-- uses: keyed_sessions, prepared_words
SELECT session_id, coalesce(normalized, '') AS content, author, created_at
FROM keyed_sessions
LEFT JOIN (
    SELECT session_id, string_agg(word, ' ' ORDER BY word_no) AS normalized FROM prepared_words GROUP BY session_id
) USING (session_id)
WHERE n_words >= 4
