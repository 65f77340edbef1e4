-- uses: dated_messages
SELECT
    id,
    created_at AS raw_time,
    utc_time + INTERVAL 3 HOURS AS created_at,
    hour(utc_time + INTERVAL 3 HOURS)::INTEGER AS hour_of_day
FROM dated_messages
