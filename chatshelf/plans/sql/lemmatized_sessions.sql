-- uses: session_words
SELECT author, string_agg(coalesce(lemma, word), ' ' ORDER BY word_no) AS content, created_at
FROM session_words
GROUP BY session_id, author, created_at
