-- uses: book_training_table, title_tfidf, standardize_book_features
SELECT book_id, feature_no, feature_value, mean_rating AS y, split_name
FROM (
    SELECT book_id, term_no AS feature_no, weight AS feature_value FROM title_tfidf
    UNION ALL
    SELECT book_id, unnest([1000, 1001, 1002, 1003]), unnest([author_z, publisher_z, year_z, count_z])
    FROM standardize_book_features
)
JOIN book_training_table USING (book_id)
