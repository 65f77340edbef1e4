-- uses: hourly_activity, author_gif_uses, author_entity_counts
SELECT author, section, row_number() OVER (PARTITION BY author, section ORDER BY rank, item)::INTEGER AS place, item, n
FROM (
    SELECT author, 'hour' AS section, hour_of_day AS rank, hour_of_day::VARCHAR AS item, sessions AS n FROM hourly_activity
    UNION ALL
    SELECT author, 'gif', -uses, gif_url, uses FROM author_gif_uses
    UNION ALL
    SELECT author, 'entity', -mentions, entity, mentions FROM author_entity_counts
)
WHERE regexp_full_match(author, 'user[1-9]')
QUALIFY place <= 150
