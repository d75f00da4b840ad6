SELECT file_path, line_no, regexp_extract_all(line_text, '[^ \t]+') AS f,
       coalesce(f[1] = lag(f[1]) OVER in_file AND f[2] = lag(f[2]) OVER in_file, false) AS repeats_previous
FROM coverage_lines WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
