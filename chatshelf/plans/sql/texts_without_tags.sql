SELECT id, regexp_replace(content, '<[^>\n]*>', '', 'g') AS content FROM messages
