-- uses: prepared_words, kept_sessions
WITH counts AS (
    SELECT author, word AS term, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS n_users
    FROM prepared_words
    WHERE author IS NOT NULL AND length(word) >= 2
    GROUP BY author, word
),
scored AS (
    SELECT *, occurrences * (ln((SELECT 1 + count(DISTINCT author) FROM kept_sessions) / (1 + n_users)) + 1) AS score
    FROM counts
)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY score DESC, term)::INTEGER AS place, term, occurrences, score
FROM scored
QUALIFY place <= 20
