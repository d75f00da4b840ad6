WITH files AS (
    SELECT file_path, string_split(ltrim(file_path, '/'), '/') AS parts, parts[1] AS root,
           len(parts) = 2 AS flat, regexp_replace(parts[-1], '\.cov(\.gz)?$', '') AS stem,
           nullif(regexp_extract(parts[-3], '^[0-9]+_((?:IR|NR)[0-9]{2})_Met$', 1), '') AS sample_id
    FROM file_listing WHERE regexp_matches(file_path, '\.cov(\.gz)?$')
), taken AS (
    SELECT file_path, root, if(flat, 'flat', 'nested') AS layout,
           if(flat, stem, sample_id || '__' || stem) AS cell_id
    FROM files WHERE flat OR (parts[-2] = 'cov_dedup_probability' AND ends_with(file_path, '.gz'))
    QUALIFY flat = bool_or(flat) OVER (PARTITION BY root)
)
SELECT *, CASE WHEN cell_id IS NULL THEN 'no_sample'
               WHEN count(*) OVER (PARTITION BY root, cell_id) > 1 THEN 'duplicate' ELSE 'ok' END AS status
FROM taken
