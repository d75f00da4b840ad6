-- uses: indexed_cells, region_counts
SELECT cell_index, c.cell_id, feature_index, mc::DOUBLE AS mc, cov::DOUBLE AS cov,
       mc / greatest(max(mc) OVER region, 1) AS scaled_mc, cov / max(cov) OVER region AS scaled_cov
FROM indexed_cells c JOIN region_counts n ON n.cell_id = c.match_id
WINDOW region AS (PARTITION BY feature_index)
