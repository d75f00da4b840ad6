-- uses: annotated_ids
WITH labelled AS (
    SELECT sample_id, label FROM selected_cells JOIN annotated_ids USING (cell_id) WHERE label IS NOT NULL
), study AS (
    SELECT label, count(*) / (SELECT count(*) FROM labelled) AS study_share FROM labelled GROUP BY label
)
SELECT sample_id, study.label, count(*) FILTER (labelled.label = study.label) AS cells,
       cells / count(*) AS share, share / study_share AS enrichment
FROM labelled, study GROUP BY sample_id, study.label, study_share
