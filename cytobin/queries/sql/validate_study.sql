-- uses: check_site_files, check_coverage_files, check_site_calls, check_training_cells, check_embeddings
WITH rules AS (
    SELECT subject, unnest(string_split(names, ' ')) AS rule
    FROM (VALUES
        ('site_file', 'short_lines non_integer bad_values'),
        ('coverage_file', 'no_sample duplicate_cell short_line bad_number repeated_coordinate'),
        ('region', 'unparseable bad_interval unaligned too_wide duplicate'),
        ('call', 'missing_number bad_position negative_count mc_above_cov'),
        ('cell', 'unknown_sample unknown_condition bad_condition unknown_batch invalid_counts no_counts'),
        ('sample', 'empty_id duplicate bad_condition'),
        ('design', 'sample_numbers'),
        ('latent', 'missing wrong_length not_finite'),
        ('uncorrected', 'missing wrong_length not_finite')
    ) subjects(subject, names)
), offenders(subject, rule, example, times) AS (
    SELECT 'site_file', unnest(['short_lines', 'non_integer', 'bad_values']), file_path,
           unnest([short_lines, non_integer, bad_values])
    FROM check_site_files
    UNION ALL SELECT 'coverage_file', reason, file_path, 1 FROM check_coverage_files
    UNION ALL SELECT 'region', status, feature, 1 FROM parse_regions
    UNION ALL SELECT 'call', rule, cell_id, violations FROM check_site_calls
    UNION ALL SELECT 'cell', fault, cell_id, 1 FROM check_training_cells
    UNION ALL SELECT 'sample', status, sample_id, 1 FROM sample_sheet_check
    UNION ALL SELECT 'design', 'sample_numbers', condition, (count(status) <> 5)::INT
    FROM (VALUES ('IR'), ('NR')) conditions(condition) LEFT JOIN sample_sheet_check USING (condition) GROUP BY condition
    UNION ALL SELECT 'latent', latent_status, cell_id, 1 FROM check_embeddings
    UNION ALL SELECT 'uncorrected', uncorrected_status, cell_id, 1 FROM check_embeddings
)
SELECT subject, rule, coalesce(sum(times), 0)::BIGINT AS violations,
       list_sort(list_distinct(list(example)))[:10] AS examples
FROM rules LEFT JOIN (FROM offenders WHERE times > 0) USING (subject, rule) GROUP BY subject, rule
