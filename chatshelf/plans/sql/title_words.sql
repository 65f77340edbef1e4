-- uses: clean_books
SELECT book_id, word, word_no
FROM (
    SELECT book_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM (
        SELECT
            book_id,
            regexp_extract_all(lower(regexp_replace(book_title, '[^\p{L}\p{N}_${space}]', '', 'g')), '[^${space}]+') AS words
        FROM clean_books
    )
)
WHERE word NOT IN (SELECT word FROM stop_words WHERE lang = 'english')
