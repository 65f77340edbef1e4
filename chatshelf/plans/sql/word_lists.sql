SELECT 'profanity' AS list_name, lower(regexp_replace(raw_line, '^[${space}]+|[${space}]+$', '', 'g')) AS word
FROM profanity_lines
WHERE word != ''
UNION SELECT 'stop', word FROM stop_words WHERE lang = 'russian'
UNION SELECT 'stop', unnest(['чё', 'че'])
