-- uses: annotated_ids
WITH steps AS (
    SELECT cell_id, 'raw' AS step FROM raw_site_files
    UNION ALL SELECT cell_id, 'qc' FROM qc_whitelist
    UNION ALL SELECT cell_id, 'selected' FROM selected_cells
)
SELECT coalesce(i.sample_id, 'TOTAL') AS sample_id,
       count(DISTINCT match_id) FILTER (step = 'raw') AS raw_cells,
       count(DISTINCT match_id) FILTER (step = 'qc') AS qc_cells,
       count(DISTINCT match_id) FILTER (step = 'selected') AS selected,
       count(DISTINCT match_id) FILTER (step = 'selected' AND matched) AS annotated,
       count(DISTINCT match_id) FILTER (step = 'selected' AND matched AND flag NOT IN ('true', '1', 'yes'))
           AS retained
FROM steps JOIN annotated_ids USING (cell_id) JOIN id_spellings i ON raw_id = cell_id
GROUP BY ROLLUP (i.sample_id)
