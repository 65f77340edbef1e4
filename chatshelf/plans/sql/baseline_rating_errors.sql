-- uses: split_ratings
WITH train AS (SELECT * FROM split_ratings WHERE split_name = 'train'),
test AS (
    SELECT rating, g, coalesce(user_mean, g) AS u, coalesce(book_mean, g) AS b
    FROM (SELECT *, (SELECT avg(rating) FROM train) AS g FROM split_ratings)
    LEFT JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id) USING (user_id)
    LEFT JOIN (SELECT book_id, avg(rating) AS book_mean FROM train GROUP BY book_id) USING (book_id)
    WHERE split_name = 'test'
)
SELECT 'global_mean' AS predictor, count(*) AS n_test, avg(abs(rating - g)) AS mae FROM test
UNION ALL SELECT 'user_mean', count(*), avg(abs(rating - u)) FROM test
UNION ALL SELECT 'book_mean', count(*), avg(abs(rating - b)) FROM test
UNION ALL SELECT 'both_means', count(*), avg(abs(rating - least(greatest(u + b - g, 1), 10))) FILTER (g IS NOT NULL) FROM test
