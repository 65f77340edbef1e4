-- uses: clean_messages, merge_sessions, kept_sessions
SELECT
    (SELECT count(*) FROM messages) AS raw_rows,
    (SELECT count(*) FROM clean_messages) AS cleaned_rows,
    (SELECT count(*) FROM merge_sessions) AS sessions,
    (SELECT count(*) FROM kept_sessions) AS kept_sessions
