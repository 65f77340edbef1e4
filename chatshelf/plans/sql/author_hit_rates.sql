-- uses: session_hits
SELECT author, sum(hits)::BIGINT AS hits, sum(words)::BIGINT AS words, sum(hits) / nullif(sum(words), 0) AS rate
FROM session_hits
WHERE author IS NOT NULL
GROUP BY author
