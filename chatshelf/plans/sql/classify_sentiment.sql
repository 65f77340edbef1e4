-- uses: scored_sessions
SELECT
    author,
    created_at,
    content,
    sentiment,
    ['нейтрально', 'позитив', 'негатив'][sentiment + 1] AS sentiment_label,
    1 / list_sum(odds) AS confidence
FROM scored_sessions
