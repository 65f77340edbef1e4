SELECT * FROM messages WHERE regexp_matches(content, 'gifs[^\n]example')
