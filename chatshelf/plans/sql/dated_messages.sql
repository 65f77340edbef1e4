SELECT
    * EXCLUDE (iso, part),
    CASE WHEN part.day NOT LIKE '0000%' AND part.clock NOT LIKE '24%' THEN
        try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(part.sign || part.hours AS INTEGER) * 60 + try_cast(part.sign || part.minutes AS INTEGER), 0
        ))
    END AS utc_time
FROM (
    SELECT
        *,
        regexp_replace(trim(created_at, ' '), '^(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d(:\d\d)?)$', '\3-\1-\2\4') AS iso,
        regexp_extract(
            iso,
            '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS part
    FROM messages
)
