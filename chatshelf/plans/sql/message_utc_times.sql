-- uses: dated_messages
SELECT id, utc_time FROM dated_messages
