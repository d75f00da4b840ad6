SELECT * FROM (
    SELECT *, regexp_extract(file_path, '^/*([^/]+)/', 1) AS root,
           regexp_extract(file_path, '(?:^|/)[0-9]+_((?:IR|NR)[0-9]{2})_Met/sites/', 1) AS sample_id,
           sample_id || '__' || regexp_extract(file_path, '([^/]*)_allc\.gz$', 1) AS cell_id
    FROM file_listing WHERE ends_with(file_path, '_allc.gz')
) WHERE sample_id <> ''
