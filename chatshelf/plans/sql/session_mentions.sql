-- uses: prepared_words
WITH RECURSIVE runs AS (
    SELECT session_id, word_no, word, string_agg(word, ' ') OVER (
        PARTITION BY session_id ORDER BY word_no
        ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(string_split(phrase, ' '))), 1) FROM entity_phrases) FOLLOWING
    ) AS run
    FROM prepared_words
),
longest AS (
    SELECT
        session_id,
        word_no,
        arg_max(phrase, length(phrase)) AS entity,
        row_number() OVER (PARTITION BY session_id ORDER BY word_no) AS match_no
    FROM runs JOIN entity_phrases ON word = split_part(phrase, ' ', 1) AND starts_with(run || ' ', phrase || ' ')
    GROUP BY session_id, word_no
),
walk AS (
    SELECT *, true AS taken, word_no + len(string_split(entity, ' ')) AS free_from FROM longest WHERE match_no = 1
    UNION ALL
    SELECT
        longest.*,
        longest.word_no >= free_from,
        if(longest.word_no >= free_from, longest.word_no + len(string_split(longest.entity, ' ')), free_from)
    FROM walk JOIN longest ON longest.session_id = walk.session_id AND longest.match_no = walk.match_no + 1
)
SELECT session_id, word_no, entity FROM walk WHERE taken
