-- uses: clean_books, book_rating_stats
SELECT *, if(('0x' || md5('42:' || book_id)[:8])::BIGINT % 100 < 20, 'test', 'train') AS split_name
FROM clean_books JOIN book_rating_stats USING (book_id)
