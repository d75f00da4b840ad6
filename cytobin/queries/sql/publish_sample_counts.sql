-- uses: region_counts, annotate_cells, sample_sheet_check
SELECT coalesce(condition, 'other') AS selection, sample_id, region_counts.*
FROM region_counts
JOIN (SELECT DISTINCT match_id, sample_id FROM annotate_cells) ON match_id = cell_id
LEFT JOIN sample_sheet_check USING (sample_id)
