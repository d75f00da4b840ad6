-- uses: indexed_cells, parse_regions
SELECT cell_id, feature_index, feature, upper(context) AS context, mc, cov
FROM site_calls c JOIN parse_regions r ON c.chrom = r.chrom AND pos > start_pos AND pos <= end_pos
WHERE status = 'ok' AND mc BETWEEN 0 AND cov AND cell_id IN (SELECT match_id FROM indexed_cells)
