-- uses: annotate_cells
SELECT attribute, category, count(*) AS cells, count(*) / (SELECT count(*) FROM annotate_cells) AS share
FROM (
    SELECT unnest(['sample_id', 'condition', 'cell_type']) AS attribute,
           unnest([sample_id, condition, cell_type]) AS category
    FROM annotate_cells
) GROUP BY attribute, category
