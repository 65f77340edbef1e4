-- uses: sort_messages_by_author
SELECT
    *,
    len(regexp_extract_all(content, '[^${space}]+')) AS n_words,
    CASE WHEN author IS NOT NULL THEN
        (epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY author ORDER BY place)) // 1000000
    END AS pause
FROM sort_messages_by_author
