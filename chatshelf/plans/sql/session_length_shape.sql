-- uses: keyed_sessions
SELECT
    author,
    count(*) AS sessions,
    avg(n_words) AS mean_words,
    max(n_words) AS max_words,
    CASE WHEN min(n_words) < max(n_words) THEN round(avg(d ** 3) / avg(d ** 2) ** 1.5, 6) + 0 END AS skewness,
    CASE WHEN min(n_words) < max(n_words) THEN round(avg(d ** 4) / avg(d ** 2) ** 2 - 3, 6) + 0 END AS kurtosis
FROM (SELECT *, n_words - avg(n_words) OVER (PARTITION BY author) AS d FROM keyed_sessions)
WHERE author IS NOT NULL
GROUP BY author
