-- uses: clean_ratings, book_rating_stats
SELECT user_id, book_id, mean_rating, rating_count FROM clean_ratings JOIN book_rating_stats USING (book_id)
