-- uses: provenance_match
SELECT sample_dir, raw_cell, passed,
       regexp_extract(sample_dir, '^[0-9]+_((?:IR|NR)[0-9]{2})_Met$', 1) AS sample_id,
       regexp_replace(string_split(raw_cell, '/')[-1], '\.cov\.gz$', '') AS s1,
       regexp_replace(regexp_replace(s1, '\.cov$', ''), '\.allc\.gz$', '') AS s2,
       if(starts_with(s2, sample_dir || '__'), substr(s2, length(sample_dir) + 3), s2) AS s3,
       if(starts_with(s3, sample_dir || '_'), substr(s3, length(sample_dir) + 2), s3) AS s4,
       if(starts_with(s4, sample_id || '__'), substr(s4, 7), s4) AS s5,
       if(starts_with(s5, sample_id || '_'), substr(s5, 6), s5) AS barcode
FROM qc_headers JOIN provenance_match USING (sample_dir)
WHERE raw_cell <> ''
