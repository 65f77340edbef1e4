-- uses: message_pauses
SELECT *, count_if(coalesce(pause > 1200, true)) OVER (PARTITION BY author ORDER BY place)::BIGINT AS session_no
FROM message_pauses
