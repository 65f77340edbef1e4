-- uses: dated_messages
SELECT
    id,
    author,
    regexp_replace(stripped, '[^а-яА-ЯёЁa-zA-Z0-9${space}]', '', 'g') AS content,
    utc_time + INTERVAL 3 HOURS AS created_at
FROM (
    SELECT *, regexp_replace(regexp_replace(content, '<[^>\n]*>', '', 'g'), 'https?://[^${space}]+', '', 'g') AS stripped
    FROM dated_messages
)
WHERE stripped != ''
