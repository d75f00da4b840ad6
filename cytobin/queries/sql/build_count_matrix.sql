-- uses: indexed_cells, annotate_cells, region_counts
SELECT cell_index, cell_id, printf('%06d.%s', cell_index, sha1(cell_id)[:10]) AS row_key,
       sample_id, condition, cell_type,
       coalesce(packed.indices, []) AS indices, coalesce(packed.mc, []) AS mc, coalesce(packed.cov, []) AS cov
FROM indexed_cells JOIN annotate_cells USING (cell_id, match_id)
LEFT JOIN (
    SELECT cell_id AS match_id, list(feature_index ORDER BY feature_index) AS indices,
           list(mc ORDER BY feature_index) AS mc, list(cov ORDER BY feature_index) AS cov
    FROM region_counts GROUP BY cell_id
) packed USING (match_id)
