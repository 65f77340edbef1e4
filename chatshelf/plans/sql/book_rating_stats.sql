-- uses: clean_ratings
SELECT book_id, avg(rating) AS mean_rating, count(*) AS rating_count FROM clean_ratings GROUP BY book_id
