-- uses: scored_bins
SELECT cell_id, chrom, start_pos, mc, cov, score FROM scored_bins WHERE score >= 0.9
