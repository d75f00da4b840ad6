-- uses: id_spellings
SELECT row_number() OVER (ORDER BY cell_no) - 1 AS cell_index, cell_id, canonical_id AS match_id
FROM selected_cells JOIN id_spellings ON raw_id = cell_id
