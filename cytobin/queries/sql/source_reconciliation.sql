-- uses: stage_cell_inputs, qc_whitelist
WITH roots AS (
    SELECT root, source, count(*) AS files, count(DISTINCT cell_id) AS cells, count(sample_id) AS staged_cells,
           count(DISTINCT sample_id) AS samples,
           count(DISTINCT sample_id) FILTER (sample_id LIKE 'IR%') AS ir_samples,
           count(DISTINCT sample_id) FILTER (sample_id LIKE 'NR%') AS nr_samples
    FROM (SELECT *, if(status = 'staged', split_part(cell_id, '__', 1), NULL) AS sample_id FROM stage_cell_inputs)
    GROUP BY root, source
), gaps AS (
    SELECT *, (SELECT count(*) FROM qc_whitelist WHERE cell_id NOT IN (
                  SELECT cell_id FROM stage_cell_inputs s WHERE s.root = roots.root AND status = 'staged'
              )) AS unstaged_cells
    FROM roots
)
SELECT *, files = cells AND cells = staged_cells AND unstaged_cells = 0
          AND samples = 10 AND ir_samples = 5 AND nr_samples = 5 AS passed
FROM gaps
