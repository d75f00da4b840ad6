-- uses: qc_whitelist, site_file_catalog, keyed_annotations, sample_sheet_check, parse_regions
SELECT * FROM (
    SELECT 'whitelist' AS source, cell_id AS key_text, listings AS occurrences FROM qc_whitelist
    UNION ALL SELECT 'site_file', cell_id, files FROM site_file_catalog WHERE folder = '/staged'
    UNION ALL SELECT 'annotation', match_id, count(*) FROM keyed_annotations GROUP BY match_id
    UNION ALL SELECT 'sample', sample_id, sheet_rows FROM sample_sheet_check WHERE sample_id <> ''
    UNION ALL SELECT 'region', chrom || ':' || start_pos, count(*)
              FROM parse_regions WHERE status = 'duplicate' GROUP BY chrom, start_pos
) WHERE occurrences > 1
