-- uses: informative_bins
SELECT cell_id, chrom, start_pos,
       ln(1 + 100000 / count(*) OVER (PARTITION BY cell_id))
           * ln(1 + (SELECT count(DISTINCT cell_id) FROM bin_counts) / hypo_cells) AS weight
FROM scored_bins JOIN informative_bins USING (chrom, start_pos) WHERE score > 0.95
