-- uses: kept_sessions, hourly_activity, author_hit_rates, sentiment_report, author_top_gifs, author_entity_clouds
SELECT * REPLACE (coalesce(sessions, 0) AS sessions)
FROM (SELECT author, count(*) AS n_messages FROM messages WHERE author IS NOT NULL GROUP BY author)
LEFT JOIN (SELECT author, count(*) AS sessions FROM kept_sessions GROUP BY author) USING (author)
LEFT JOIN (
    SELECT author, first(hour_of_day ORDER BY sessions DESC, hour_of_day) AS peak_hour FROM hourly_activity GROUP BY author
) USING (author)
LEFT JOIN (SELECT author, rate AS profanity_rate FROM author_hit_rates) USING (author)
LEFT JOIN (SELECT author, positive_share, negative_share FROM sentiment_report) USING (author)
LEFT JOIN (SELECT author, gif_url AS top_gif FROM author_top_gifs WHERE place = 1) USING (author)
LEFT JOIN (SELECT author, entity AS top_entity FROM author_entity_clouds WHERE place = 1) USING (author)
