-- uses: numbered_messages
SELECT id, author, created_at, session_no FROM numbered_messages
