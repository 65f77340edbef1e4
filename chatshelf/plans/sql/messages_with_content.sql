SELECT * FROM messages WHERE content IS NOT NULL
