-- uses: keyed_prepared_sessions, prepared_words
SELECT
    *,
    (list_position(scores, list_max(scores)) - 1)::INTEGER AS sentiment,
    list_transform(scores, lambda score: exp((score - list_max(scores)) / 1000)) AS odds
FROM (
    SELECT keyed_prepared_sessions.*, coalesce(sums, [0, 0, 0]) AS scores
    FROM keyed_prepared_sessions
    LEFT JOIN (
        SELECT session_id, [sum(w_neutral), sum(w_positive), sum(w_negative)] AS sums
        FROM prepared_words JOIN sentiment_weights ON word = token
        WHERE word_no <= 512
        GROUP BY session_id
    ) USING (session_id)
)
