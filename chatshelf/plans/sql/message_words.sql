SELECT id, (generate_subscripts(words, 1) - 1)::INTEGER AS position, unnest(words) AS word
FROM (SELECT id, regexp_extract_all(content, '[^${space}]+') AS words FROM messages)
