-- uses: annotated_ids
SELECT cell_id, match_id, matched, sample_id, condition, cell_type, exclude_from_main_analysis, technical_batch, note
FROM selected_cells JOIN annotated_ids USING (cell_id)
