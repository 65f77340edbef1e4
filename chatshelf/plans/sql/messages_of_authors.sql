SELECT * FROM messages WHERE regexp_full_match(author, 'user[1-9]')
