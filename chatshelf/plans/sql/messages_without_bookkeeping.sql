SELECT author, content, created_at FROM messages
