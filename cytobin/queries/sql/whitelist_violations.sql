-- uses: header_lines, qc_whitelist
SELECT CASE WHEN sample_id = '' THEN 'unsupported_directory' WHEN NOT passed THEN 'failed_provenance'
            ELSE 'empty_barcode' END AS rule,
       sample_dir AS subject, count(*) AS lines
FROM header_lines WHERE sample_id = '' OR NOT passed OR barcode = '' GROUP BY ALL
UNION ALL
SELECT 'repeated_cell', cell_id, listings FROM qc_whitelist WHERE listings > 1
UNION ALL
SELECT DISTINCT 'missing_header', sample_dir, 0 FROM qc_provenance ANTI JOIN header_lines USING (sample_dir)
