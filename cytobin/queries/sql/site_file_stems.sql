SELECT file_path,
       CASE WHEN ends_with(name, '.allc.tsv.gz') THEN name[:-13]
            WHEN ends_with(name, '.allc.tsv') THEN name[:-10]
            WHEN ends_with(name, '.tsv.gz') THEN name[:-8]
            ELSE regexp_replace(name, '\.[^.]*$', '') END AS raw_id
FROM (
    SELECT file_path, string_split(file_path, '/')[-1] AS name
    FROM (SELECT file_path FROM file_listing UNION SELECT file_path FROM site_lines)
)
