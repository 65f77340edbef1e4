-- uses: parse_message_times
SELECT id, hour_of_day FROM parse_message_times
