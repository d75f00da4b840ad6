-- uses: annotated_ids
SELECT (SELECT count(*) FROM clean_annotations) AS annotation_rows,
       (SELECT count(*) FROM sample_sheet_check WHERE status = 'ok') AS sheet_samples,
       count(*) FILTER (matched) AS matched_cells, count(*) FILTER (NOT matched) AS unmatched_cells,
       avg(matched::INT) AS match_rate, count(*) FILTER (cell_type <> 'Unannotated') AS typed_cells,
       count(DISTINCT sample_id) AS samples_detected,
       count(*) FILTER (sample_id = 'Unknown') AS unknown_sample_cells,
       count(*) FILTER (condition = 'Unknown') AS unknown_condition_cells,
       count(*) FILTER (flag IN ('true', '1', 'yes')) AS excluded_cells,
       matched_cells - excluded_cells AS retained_cells
FROM selected_cells JOIN annotated_ids USING (cell_id)
