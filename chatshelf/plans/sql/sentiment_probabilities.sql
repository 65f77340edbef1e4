-- uses: scored_sessions
SELECT
    author,
    created_at,
    odds[2] / list_sum(odds) AS p_positive,
    odds[1] / list_sum(odds) AS p_neutral,
    odds[3] / list_sum(odds) AS p_negative,
    sentiment
FROM scored_sessions
