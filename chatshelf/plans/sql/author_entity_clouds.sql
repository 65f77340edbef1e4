-- uses: author_entity_counts
SELECT
    author,
    row_number() OVER (PARTITION BY author ORDER BY mentions DESC, entity)::INTEGER AS place,
    entity,
    mentions,
    mentions / max(mentions) OVER (PARTITION BY author) AS weight
FROM author_entity_counts
QUALIFY place <= 20
