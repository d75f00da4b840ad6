-- uses: build_count_matrix
SELECT cell_id, sample_id AS batch, len(indices) AS regions,
       CASE WHEN sample_id = 'Unknown' THEN 'unknown_sample' WHEN upper(condition) = 'UNKNOWN' THEN 'unknown_condition'
            WHEN condition NOT IN ('IR', 'NR') THEN 'bad_condition' WHEN regions = 0 THEN 'no_counts' END AS fault
FROM build_count_matrix
