-- uses: clean_ratings
SELECT
    a.book_id,
    row_number() OVER (PARTITION BY a.book_id ORDER BY count(*) DESC, b.book_id)::INTEGER AS place,
    b.book_id AS other_book_id,
    count(*) AS shared_users
FROM clean_ratings AS a JOIN clean_ratings AS b ON a.user_id = b.user_id AND a.book_id != b.book_id
GROUP BY a.book_id, b.book_id
QUALIFY place <= 10
