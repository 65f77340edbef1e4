SELECT id, regexp_replace(content, 'https?://[^${space}]+', '', 'g') AS content FROM messages
