-- uses: book_training_table, title_words
WITH counts AS (
    SELECT book_id, split_name, word AS term, count(*) AS n
    FROM title_words JOIN book_training_table USING (book_id)
    WHERE length(word) >= 2
    GROUP BY ALL
),
frequent AS (
    SELECT term, count(*) AS n_titles FROM counts WHERE split_name = 'train' GROUP BY term ORDER BY sum(n) DESC, term LIMIT 1000
),
vocabulary AS (
    SELECT
        term,
        (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_no,
        ln((SELECT 1 + count(*) FROM book_training_table WHERE split_name = 'train') / (1 + n_titles)) + 1 AS idf
    FROM frequent
)
SELECT book_id, term, term_no, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY book_id)) AS weight
FROM counts JOIN vocabulary USING (term)
