SELECT created_at, channel, author FROM messages
