-- uses: scored_bins
SELECT chrom, start_pos, end_pos, count(*) FILTER (score > 0.95) AS hypo_cells, count(*) AS covered_cells
FROM scored_bins GROUP BY ALL HAVING hypo_cells > (SELECT count(DISTINCT cell_id) // 200 FROM bin_counts)
