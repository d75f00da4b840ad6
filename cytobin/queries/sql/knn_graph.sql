-- uses: nearest_cells
SELECT src, neighbor_rank, dst, distance FROM nearest_cells WHERE representation = 'latent'
