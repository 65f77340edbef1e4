-- uses: keyed_sessions
SELECT *
FROM (
    SELECT session_id, author, created_at, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(lower(content), '[^${space}]+') AS words FROM keyed_sessions WHERE n_words >= 4)
)
LEFT JOIN (SELECT word, arg_min(lemma, parse_no) AS lemma, count(*) AS parses FROM word_forms GROUP BY word) USING (word)
