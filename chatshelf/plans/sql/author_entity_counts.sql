-- uses: entity_mentions
SELECT author, entity, count(*) AS mentions FROM entity_mentions WHERE author IS NOT NULL GROUP BY ALL
