-- uses: scored_sessions
SELECT
    author,
    count(*) FILTER (sentiment = 1) AS positive,
    count(*) FILTER (sentiment = 0) AS neutral,
    count(*) FILTER (sentiment = 2) AS negative,
    positive / count(*) AS positive_share,
    neutral / count(*) AS neutral_share,
    negative / count(*) AS negative_share
FROM scored_sessions
WHERE author IS NOT NULL
GROUP BY author
