-- uses: numbered_messages
SELECT
    min(place) AS session_id,
    author,
    string_agg(content, ' ' ORDER BY place) AS content,
    min(created_at) AS started_at,
    max(created_at) AS created_at,
    count(*) AS n_messages,
    sum(n_words)::BIGINT AS n_words
FROM numbered_messages
GROUP BY author, session_no
