-- uses: parse_regions
SELECT (SELECT count(*) FROM selected_cells) AS cells, count(*) AS features,
       (SELECT sha256(coalesce(string_agg(cell_id || chr(0), '' ORDER BY cell_no), '')) FROM selected_cells)
           AS cell_sha256,
       sha256(coalesce(string_agg(concat_ws(chr(9), feature, chrom, start_pos, end_pos) || chr(10), ''
                                  ORDER BY feature_index), '')) AS region_sha256,
       'CGN' AS context, 5000 AS bin_size
FROM parse_regions WHERE status = 'ok'
