-- uses: book_training_table, encode_book_categories
SELECT
    book_id,
    split_name,
    coalesce(
        (COLUMNS('_z$') - avg(COLUMNS('_z$')) FILTER (split_name = 'train') OVER ())
            / nullif(stddev_pop(COLUMNS('_z$')) FILTER (split_name = 'train') OVER (), 0),
        0
    )
FROM (
    SELECT book_id, split_name, author_code AS author_z, publisher_code AS publisher_z, pub_year AS year_z, rating_count AS count_z
    FROM book_training_table JOIN encode_book_categories USING (book_id, split_name)
)
