SELECT id, regexp_replace(content, '[^а-яА-ЯёЁa-zA-Z0-9${space}]', '', 'g') AS content FROM messages
