-- uses: matrix_shape_check
SELECT a.pair_id, a.i, b.j, sum(a.v * b.v)::BIGINT AS v
FROM matrix_cells AS a JOIN matrix_cells AS b ON a.pair_id = b.pair_id AND a.j = b.i
WHERE a.side = 'a' AND b.side = 'b' AND a.pair_id IN (SELECT pair_id FROM matrix_shape_check WHERE verdict = 'ok')
GROUP BY ALL
