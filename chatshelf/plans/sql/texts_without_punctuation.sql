SELECT id, regexp_replace(content, '[^\p{L}\p{N}_${space}]', '', 'g') AS content FROM messages
