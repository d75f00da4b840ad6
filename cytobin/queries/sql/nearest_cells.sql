-- uses: cell_distances
SELECT *, (row_number() OVER (PARTITION BY representation, src ORDER BY distance, dst))::INT AS neighbor_rank
FROM cell_distances QUALIFY neighbor_rank <= 15
