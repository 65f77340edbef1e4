-- uses: book_training_table
WITH train AS (SELECT * FROM book_training_table WHERE split_name = 'train'),
authors AS (SELECT book_author, row_number() OVER (ORDER BY book_author) - 1 AS code FROM train GROUP BY book_author),
publishers AS (SELECT publisher, row_number() OVER (ORDER BY publisher) - 1 AS code FROM train GROUP BY publisher)
SELECT
    book_id,
    split_name,
    coalesce(authors.code, (SELECT count(*) FROM authors)) AS author_code,
    coalesce(publishers.code, (SELECT count(*) FROM publishers)) AS publisher_code
FROM book_training_table LEFT JOIN authors USING (book_author) LEFT JOIN publishers USING (publisher)
