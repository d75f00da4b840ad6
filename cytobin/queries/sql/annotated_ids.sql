-- uses: text_rules, id_spellings, clean_annotations, sample_sheet_check
WITH annotated AS (
    SELECT raw_id AS cell_id, canonical_id AS match_id, a.match_id IS NOT NULL AS matched,
           coalesce(a.sample_id, i.sample_id) AS sample_id,
           coalesce(by_sample.condition, a.condition, by_id.condition, 'Unknown') AS condition,
           coalesce(a.cell_type, 'Unannotated') AS cell_type,
           coalesce(a.exclude_from_main_analysis, 'Unknown') AS exclude_from_main_analysis,
           coalesce(a.technical_batch, 'Unknown') AS technical_batch, coalesce(a.note, 'Unknown') AS note
    FROM id_spellings i
    LEFT JOIN clean_annotations a ON a.match_id = i.canonical_id
    LEFT JOIN sample_sheet_check by_sample ON by_sample.sample_id = coalesce(a.sample_id, i.sample_id)
    LEFT JOIN sample_sheet_check by_id ON by_id.sample_id = i.sample_id
)
SELECT annotated.*, lower(regexp_replace(exclude_from_main_analysis, padding, '', 'g')) AS flag,
       flag IN ('1', 'true', 't', 'yes', 'y') AS excluded, regexp_replace(cell_type, padding, '', 'g') AS trimmed,
       if(excluded OR lower(trimmed) IN ('', 'unknown', 'unannotated', 'nan'), NULL, trimmed) AS label
FROM annotated, text_rules
