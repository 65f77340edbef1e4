-- uses: session_words, word_lists
SELECT session_id, author, part AS word, row_number() OVER (PARTITION BY session_id ORDER BY word_no, part_no) AS word_no
FROM (
    SELECT *, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no
    FROM (
        SELECT
            *,
            coalesce(lemma, word).regexp_replace('[^\p{L}\p{N}_${space}]', '', 'g').lower()
                .regexp_extract_all('[^${space}]+') AS parts
        FROM session_words
    )
)
WHERE part NOT IN (SELECT word FROM word_lists WHERE list_name = 'stop')
