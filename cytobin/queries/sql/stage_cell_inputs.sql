-- uses: raw_site_files, coverage_file_catalog, qc_whitelist
WITH sites AS (
    SELECT file_path, root, 'sites' AS source, cell_id FROM raw_site_files SEMI JOIN qc_whitelist USING (cell_id)
), kept AS (
    SELECT * FROM sites
    UNION ALL
    SELECT file_path, root, 'coverage', cell_id FROM coverage_file_catalog SEMI JOIN qc_whitelist USING (cell_id)
    WHERE root NOT IN (SELECT root FROM sites)
)
SELECT *,
       CASE WHEN source = 'sites'
                 AND file_path || '.tbi' NOT IN (SELECT file_path FROM file_listing WHERE size_bytes > 0)
                THEN 'no_index'
            WHEN count(*) OVER (PARTITION BY root, cell_id) > 1 THEN 'duplicate' ELSE 'staged' END AS status
FROM kept
