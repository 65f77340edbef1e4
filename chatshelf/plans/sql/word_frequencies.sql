-- uses: prepared_words
SELECT word, count(*) AS occurrences, (SELECT count(*) FROM prepared_words) AS total_words FROM prepared_words GROUP BY word
