-- uses: clean_books, title_words
SELECT book_id, coalesce(string_agg(word, ' ' ORDER BY word_no), '') AS normalized_title, count(word)::INTEGER AS n_words
FROM clean_books LEFT JOIN title_words USING (book_id)
GROUP BY book_id
