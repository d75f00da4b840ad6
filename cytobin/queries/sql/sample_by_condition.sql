-- uses: annotate_cells
SELECT sample_id, count(*) FILTER (condition = 'IR') AS ir_cells, count(*) FILTER (condition = 'NR') AS nr_cells,
       count(*) FILTER (condition NOT IN ('IR', 'NR')) AS other_cells,
       count(DISTINCT condition) = 1 AS single_condition
FROM annotate_cells GROUP BY sample_id
