-- uses: clean_ratings
SELECT
    user_id,
    book_id,
    rating,
    if(('0x' || md5('42:' || user_id || ':' || book_id)[:8])::BIGINT % 100 < 20, 'test', 'train') AS split_name
FROM clean_ratings
