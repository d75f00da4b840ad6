-- uses: indexed_cells, parse_regions, region_counts
SELECT cell_index, c.cell_id,
       coalesce(list(coalesce(mc, 0) ORDER BY r.feature_index) FILTER (status = 'ok'), []) AS mc,
       coalesce(list(coalesce(cov, 0) ORDER BY r.feature_index) FILTER (status = 'ok'), []) AS cov
FROM indexed_cells c
LEFT JOIN parse_regions r ON status = 'ok'
LEFT JOIN region_counts n ON n.cell_id = c.match_id AND n.feature_index = r.feature_index
GROUP BY cell_index, c.cell_id
