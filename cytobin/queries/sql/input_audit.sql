-- uses: indexed_cells, cell_file_match, annotate_cells, duplicate_keys
WITH lacking AS (
    SELECT count(*) AS missing_files, coalesce(list(cell_id ORDER BY cell_index)[:10], []) AS missing_examples
    FROM indexed_cells JOIN cell_file_match USING (match_id) WHERE status = 'missing'
), surplus AS (
    SELECT count(*) AS extra_files, coalesce(list(match_id ORDER BY match_id)[:10], []) AS extra_examples
    FROM cell_file_match WHERE status = 'extra'
), unresolved AS (
    SELECT count(*) FILTER (sample_id = 'Unknown') AS unknown_sample_cells,
           count(*) FILTER (condition = 'Unknown') AS unknown_condition_cells
    FROM annotate_cells
), unused AS (
    SELECT coalesce(list(sample_id ORDER BY sample_id), []) AS absent_samples
    FROM sample_sheet_check ANTI JOIN annotate_cells USING (sample_id) WHERE status = 'ok'
), shape AS (
    SELECT (SELECT count(*) FROM selected_cells) AS cells, count(feature_index) AS regions FROM parse_regions
)
SELECT *, round(cells * regions * 4 / 2 ** 30, 2) AS dense_gib,
       list_filter([
           (SELECT if(bool_and(status = 'ok') AND count(*) FILTER (condition = 'IR') = 5
                      AND count(*) FILTER (condition = 'NR') = 5, NULL, 'sample_sheet') FROM sample_sheet_check),
           (SELECT min('regions') FROM parse_regions WHERE status <> 'ok'),
           (SELECT min('duplicates') FROM duplicate_keys WHERE source IN ('annotation', 'site_file')),
           if(missing_files > 0, 'missing', NULL),
           if(extra_files > 0, 'extra', NULL),
           if(unknown_sample_cells + unknown_condition_cells > 0, 'unknown', NULL),
           if(len(absent_samples) > 0, 'absent', NULL)
       ], lambda failure: failure IS NOT NULL) AS failures
FROM shape, lacking, surplus, unresolved, unused
