SELECT id, lower(content) AS content FROM messages
