SELECT * FROM messages WHERE length(content) > 0
