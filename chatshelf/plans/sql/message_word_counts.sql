SELECT id, len(regexp_extract_all(content, '[^${space}]+'))::INTEGER AS n_words FROM messages
