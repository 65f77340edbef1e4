SELECT user_id, book_id, avg(rating) AS rating, count(*) AS n_scores
FROM ratings
WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND ratings.rating BETWEEN 1 AND 10
GROUP BY user_id, book_id
