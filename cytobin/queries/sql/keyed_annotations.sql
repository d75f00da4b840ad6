-- uses: text_rules, id_spellings
SELECT canonical_id AS match_id, sample_name AS sample_id, upper(group_name) AS condition,
       cell_type_integrated AS cell_type, exclude_from_main_analysis, technical_batch, note
FROM (
    SELECT if(list_contains(missing, COLUMNS(a.*)), NULL, COLUMNS(a.*)) FROM cell_annotations a, text_rules
) JOIN id_spellings ON raw_id = cell_id
