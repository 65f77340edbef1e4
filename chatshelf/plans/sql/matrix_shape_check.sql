WITH shapes AS (
    SELECT
        pair_id,
        max(i + 1) FILTER (side = 'a') AS a_rows,
        max(j + 1) FILTER (side = 'a') AS a_cols,
        max(i + 1) FILTER (side = 'b') AS b_rows,
        max(j + 1) FILTER (side = 'b') AS b_cols,
        CASE WHEN a_rows IS NULL OR b_rows IS NULL THEN 'missing_side' WHEN a_cols != b_rows THEN 'mismatch' ELSE 'ok' END AS verdict
    FROM matrix_cells
    GROUP BY pair_id
),
terms AS (
    SELECT a.pair_id, count(*) AS n
    FROM matrix_cells AS a JOIN matrix_cells AS b ON a.pair_id = b.pair_id AND a.j = b.i
    WHERE a.side = 'a' AND b.side = 'b'
    GROUP BY a.pair_id
)
SELECT shapes.*, CASE WHEN verdict = 'ok' THEN coalesce(n, 0) END AS multiplications FROM shapes LEFT JOIN terms USING (pair_id)
