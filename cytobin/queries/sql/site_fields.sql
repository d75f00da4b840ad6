-- uses: site_file_stems, id_spellings
WITH split AS (
    SELECT file_path, line_no, starts_with(line_text, '#') AS is_comment, string_split(line_text, chr(9)) AS f,
           list_transform(f, lambda v: if(regexp_full_match(v, ' *[+-]?[0-9]{1,18} *'),
                                          try_cast(trim(v) AS BIGINT), NULL)) AS n
    FROM site_lines
)
SELECT file_path, line_no, canonical_id AS cell_id, f[1] AS chrom, n[2] AS pos, f[3] AS strand, f[4] AS context,
       n[5] AS mc, n[6] AS cov,
       CASE WHEN is_comment THEN 'comment' WHEN len(f) < 6 THEN 'short'
            WHEN pos IS NULL OR mc IS NULL OR cov IS NULL THEN 'non_integer'
            WHEN pos < 1 OR mc < 0 OR mc > cov THEN 'bad_value' ELSE 'ok' END AS kind
FROM split JOIN site_file_stems USING (file_path) JOIN id_spellings USING (raw_id)
