-- uses: site_file_catalog, id_spellings
SELECT match_id, coalesce(selected, 0) AS selected_rows, coalesce(found, 0) AS files,
       CASE WHEN found IS NULL THEN 'missing' WHEN selected IS NULL THEN 'extra'
            WHEN found > 1 THEN 'ambiguous' ELSE 'matched' END AS status,
       if(found = 1, file_paths[1], NULL) AS file_path
FROM (SELECT canonical_id AS match_id, count(*) AS selected
      FROM selected_cells JOIN id_spellings ON raw_id = cell_id GROUP BY ALL)
FULL JOIN (SELECT cell_id AS match_id, files AS found, file_paths
           FROM site_file_catalog WHERE folder = '/staged') USING (match_id)
