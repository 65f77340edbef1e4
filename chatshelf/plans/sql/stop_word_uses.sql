-- uses: clean_messages, word_lists
SELECT word, count(id) AS occurrences
FROM word_lists
LEFT JOIN (SELECT id, unnest(regexp_extract_all(lower(content), '[^${space}]+')) AS word FROM clean_messages) USING (word)
WHERE list_name = 'stop'
GROUP BY word
