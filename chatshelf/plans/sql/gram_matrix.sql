WITH entries AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INTEGER AS k, unnest(embedding)::DOUBLE AS x FROM embeddings
)
SELECT a.k AS i, b.k AS j, coalesce(sum(a.x * b.x) FILTER (isfinite(a.x) AND isfinite(b.x)), 0) AS v
FROM entries AS a JOIN entries AS b USING (vec_id)
GROUP BY ALL
