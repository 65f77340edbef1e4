-- uses: clean_books, clean_ratings
SELECT
    publisher,
    count(DISTINCT book_id) AS n_books,
    count(*) AS n_ratings,
    avg(rating) AS mean_rating,
    CASE WHEN min(rating) < max(rating) THEN round(avg(d ** 3) / avg(d ** 2) ** 1.5, 6) + 0 END AS skewness,
    CASE WHEN min(rating) < max(rating) THEN round(avg(d ** 4) / avg(d ** 2) ** 2 - 3, 6) + 0 END AS kurtosis
FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY publisher) AS d FROM clean_ratings JOIN clean_books USING (book_id))
GROUP BY publisher
