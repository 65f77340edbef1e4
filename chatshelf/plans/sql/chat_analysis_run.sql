-- uses: gif_leaderboards, session_hits, hourly_activity, profanity_report, sentiment_report, entity_ranking, author_entity_clouds
SELECT output_name, n_rows, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'gif_leaderboards' AS output_name, count(*) AS n_rows, sum(uses) AS total FROM gif_leaderboards
    UNION ALL SELECT 'prepare_sessions', count(*), sum(words) FROM session_hits
    UNION ALL SELECT 'hourly_activity', count(*), sum(sessions) FROM hourly_activity
    UNION ALL SELECT 'profanity_report', count(*), sum(hits) FROM profanity_report
    UNION ALL SELECT 'sentiment_report', count(*), sum(positive) FROM sentiment_report
    UNION ALL SELECT 'entity_ranking', count(*), sum(mentions) FROM entity_ranking
    UNION ALL SELECT 'author_entity_clouds', count(*), sum(mentions) FROM author_entity_clouds
)
