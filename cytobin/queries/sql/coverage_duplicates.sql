-- uses: coverage_fields
SELECT file_path, f[1] AS chrom, f[2] AS start_text, count(*) AS occurrences,
       min(line_no) AS first_line, max(line_no) AS last_line,
       bool_or(repeats_previous) AS adjacent, count(DISTINCT f[5:6]) > 1 AS conflicting
FROM coverage_fields WHERE len(f) >= 2 GROUP BY 1, 2, 3 HAVING count(*) > 1
