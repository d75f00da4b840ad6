-- uses: text_rules, site_file_stems, raw_site_files, qc_whitelist
WITH ids AS (
    SELECT cell_id AS raw_id FROM selected_cells
    UNION SELECT cell_id FROM cell_annotations
    UNION SELECT cell_id FROM cell_embeddings
    UNION SELECT cell_id FROM site_calls
    UNION SELECT cell_id FROM raw_site_files
    UNION SELECT cell_id FROM qc_whitelist
    UNION SELECT raw_id FROM site_file_stems
), canonical AS (
    SELECT raw_id, regexp_replace(raw_id, padding, '', 'g') AS trimmed,
           regexp_extract(trimmed, '^(?:[0-9]+_)?((?:IR|NR)[0-9]{2})(?:_Met)?(?:__|_|-)(.+)$',
                          ['prefix', 'barcode']) AS parts,
           if(parts['prefix'] <> '', parts['prefix'] || '__' || parts['barcode'],
              regexp_replace(trimmed, '^([^-_]+)-', '\1_')) AS canonical_id
    FROM ids, text_rules WHERE raw_id IS NOT NULL
)
SELECT raw_id, canonical_id,
       coalesce(nullif(regexp_extract(canonical_id, '^(?:[^_]+_)?((?:IR|NR)[0-9]{2})_', 1), ''), 'Unknown')
           AS sample_id
FROM canonical
