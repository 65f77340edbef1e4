-- uses: session_mentions, scored_sessions
SELECT
    entity,
    count(*) AS sessions,
    count(*) FILTER (sentiment = 1) AS positive,
    count(*) FILTER (sentiment = 0) AS neutral,
    count(*) FILTER (sentiment = 2) AS negative,
    (positive - negative) / sessions AS net_sentiment
FROM (SELECT DISTINCT session_id, entity FROM session_mentions) JOIN scored_sessions USING (session_id)
GROUP BY entity
