-- uses: keyed_prepared_sessions, prepared_words, word_lists
SELECT
    session_id,
    sessions.author,
    created_at,
    count(word) AS words,
    count(list_name) AS hits,
    list_sort(list(DISTINCT word) FILTER (list_name IS NOT NULL)) AS matched
FROM keyed_prepared_sessions AS sessions
LEFT JOIN prepared_words USING (session_id)
LEFT JOIN (SELECT * FROM word_lists WHERE list_name = 'profanity') USING (word)
GROUP BY ALL
