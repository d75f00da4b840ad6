-- uses: fuzzy_graph, annotated_ids
WITH members AS (
    SELECT cell_id, unnest(['cell_type', 'sample_id', 'condition']) AS grouped_by,
           unnest([coalesce(label, ''), sample_id, condition]) AS category
    FROM annotated_ids JOIN check_embeddings USING (cell_id) WHERE usable
), directed AS (
    SELECT unnest([cell_a, cell_b]) AS src, unnest([cell_b, cell_a]) AS dst, weight FROM fuzzy_graph
), categories AS (
    SELECT a.grouped_by, a.category, sum(weight) AS total,
           sum(if(a.category = b.category, weight, 0)) / 2 AS inside,
           (SELECT nullif(sum(weight), 0) FROM fuzzy_graph) AS m
    FROM members a LEFT JOIN directed ON src = a.cell_id
    LEFT JOIN members b ON dst = b.cell_id AND a.grouped_by = b.grouped_by
    GROUP BY a.grouped_by, a.category
)
SELECT grouped_by, resolution, count(category) AS group_count,
       sum(inside / m - resolution * (total / (2 * m)) ** 2) AS modularity
FROM (SELECT *, unnest([0.5, 1.0]::DOUBLE[]) AS resolution
      FROM (SELECT unnest(['cell_type', 'sample_id', 'condition']) AS grouped_by))
LEFT JOIN categories USING (grouped_by) GROUP BY grouped_by, resolution
