-- uses: nearest_cells, annotated_ids
WITH shares AS (
    SELECT representation, src, coalesce(a.label, 'Unannotated') AS label, count(*) AS edges,
           a.sample_id = b.sample_id AS same, count(*) / sum(count(*)) OVER (PARTITION BY representation, src) AS q
    FROM nearest_cells JOIN annotated_ids a ON a.cell_id = src JOIN annotated_ids b ON b.cell_id = dst
    GROUP BY representation, src, a.label, a.sample_id, b.sample_id
)
SELECT representation, label, count(DISTINCT src) AS cells,
       sum(if(same, edges, 0)) / sum(edges) AS same_sample_share,
       sum(q * ln(1 / q)) / count(DISTINCT src) AS mean_entropy
FROM shares GROUP BY representation, label
