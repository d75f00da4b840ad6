-- uses: site_file_stems, id_spellings
WITH taken AS (
    SELECT file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           ends_with(file_path, '.gz') AS compressed
    FROM file_listing WHERE ends_with(file_path, '.allc.tsv.gz') OR ends_with(file_path, '.allc.tsv')
    QUALIFY compressed = bool_or(compressed) OVER (PARTITION BY folder)
)
SELECT folder, canonical_id AS cell_id, count(*) AS files, list(file_path ORDER BY file_path) AS file_paths
FROM taken JOIN site_file_stems USING (file_path) JOIN id_spellings USING (raw_id) GROUP BY ALL
