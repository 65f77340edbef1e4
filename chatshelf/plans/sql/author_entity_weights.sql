-- uses: author_entity_clouds
SELECT author, entity, weight FROM author_entity_clouds
