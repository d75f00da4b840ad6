-- uses: indexed_cells, assigned_calls, region_counts
SELECT match_id AS cell_id,
       (SELECT count(*) FROM site_calls c WHERE c.cell_id = match_id) AS input_sites,
       (SELECT count(*) FROM assigned_calls c WHERE c.cell_id = match_id AND context LIKE 'CG%') AS selected_sites,
       (SELECT count(*) FROM region_counts c WHERE c.cell_id = match_id) AS nonzero_regions,
       (SELECT coalesce(max(mc), 0) FROM region_counts c WHERE c.cell_id = match_id) AS max_mc,
       (SELECT coalesce(max(cov), 0) FROM region_counts c WHERE c.cell_id = match_id) AS max_cov
FROM (SELECT DISTINCT match_id FROM indexed_cells)
