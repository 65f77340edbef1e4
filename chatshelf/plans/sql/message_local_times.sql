-- uses: parse_message_times
SELECT id, created_at FROM parse_message_times
