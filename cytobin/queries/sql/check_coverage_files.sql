-- uses: coverage_fields
WITH judged AS (
    SELECT file_path, line_no,
           CASE WHEN len(f) < 6 THEN 'short_line'
                WHEN NOT regexp_full_match(concat_ws(' ', f[2], f[5], f[6]), '[0-9]{1,18} [0-9]{1,18} [0-9]{1,18}')
                    THEN 'bad_number'
                WHEN repeats_previous THEN 'repeated_coordinate' END AS fault
    FROM coverage_fields
), files AS (
    SELECT file_path, string_split(file_path, '/') AS parts, count(*) AS lines,
           arg_min(fault, line_no) AS first_fault, min(line_no) FILTER (fault IS NOT NULL) AS first_line
    FROM judged GROUP BY file_path
), named AS (
    SELECT *, if(parts[-2] = 'cov_dedup_probability',
                 nullif(regexp_extract(parts[-3], '^[0-9]+_((?:IR|NR)[0-9]{2})_Met$', 1), '') || '__', '')
                  || regexp_replace(parts[-1], '\.cov(\.gz)?$', '') AS cell_id
    FROM files
)
SELECT file_path, cell_id, lines,
       CASE WHEN cell_id IS NULL THEN 'no_sample'
            WHEN count(*) OVER (PARTITION BY cell_id) > 1 THEN 'duplicate_cell' ELSE first_fault END AS reason,
       if(reason = first_fault, first_line, NULL) AS line_no
FROM named
