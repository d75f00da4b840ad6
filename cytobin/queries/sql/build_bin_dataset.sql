-- uses: scored_bins, qc_whitelist
SELECT cell_id, chrom, start_pos, end_pos, mc, cov, if(score >= 0.9, score, 0) AS hypo_score
FROM scored_bins SEMI JOIN qc_whitelist USING (cell_id)
