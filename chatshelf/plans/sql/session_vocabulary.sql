-- uses: session_words
SELECT word, count(*) AS occurrences, count(DISTINCT session_id) AS sessions, coalesce(parses, 0) AS parses, lemma
FROM session_words
GROUP BY word, parses, lemma
