WITH finite AS (SELECT sample_id, CASE WHEN isfinite(x) THEN x END AS x FROM sample_values),
shifted AS (SELECT sample_id, x - min(x) OVER (PARTITION BY sample_id) AS x FROM finite)
SELECT
    sample_id,
    count(x) AS n,
    CASE WHEN max(x) > 0 THEN round(avg(d ** 3) / avg(d ** 2) ** 1.5, 2) + 0 END AS skewness,
    CASE WHEN max(x) > 0 THEN round(avg(d ** 4) / avg(d ** 2) ** 2 - 3, 2) + 0 END AS kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY sample_id) AS d FROM shifted)
GROUP BY sample_id
