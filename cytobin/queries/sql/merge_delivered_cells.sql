-- uses: bin_counts, ingest_site_files
WITH newest AS (
    SELECT cell_id, first(file_path ORDER BY modified_at DESC NULLS LAST, file_path DESC) AS file_path
    FROM ingest_site_files LEFT JOIN file_listing USING (file_path) GROUP BY cell_id
)
SELECT cell_id, chrom, start_pos, mc, cov, 'kept' AS origin FROM bin_counts ANTI JOIN newest USING (cell_id)
UNION ALL
SELECT cell_id, c.chrom, start_pos, sum(mc)::BIGINT, sum(cov)::BIGINT,
       if(cell_id IN (SELECT cell_id FROM bin_counts), 'replaced', 'inserted')
FROM ingest_site_files c
JOIN newest USING (cell_id, file_path)
JOIN tile_genome t ON c.chrom = t.chrom AND pos > start_pos AND pos <= end_pos
WHERE context ILIKE 'CG%' GROUP BY cell_id, c.chrom, start_pos HAVING sum(cov) > 0
