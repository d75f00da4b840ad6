-- uses: coverage_fields, check_coverage_files
SELECT cell_id, c.line_no, f[1] AS chrom, f[2]::BIGINT AS pos, '+' AS strand, 'CGN' AS context,
       f[5]::BIGINT AS mc, f[5]::BIGINT + f[6]::BIGINT AS cov, 1 AS flag
FROM coverage_fields c JOIN check_coverage_files USING (file_path) WHERE reason IS NULL
