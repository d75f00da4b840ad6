-- uses: nearest_cells, annotated_ids
WITH links AS (
    SELECT representation, a.label, b.label AS other, count(*) AS n
    FROM nearest_cells JOIN annotated_ids a ON a.cell_id = src JOIN annotated_ids b ON b.cell_id = dst
    WHERE a.label IS NOT NULL AND b.label IS NOT NULL GROUP BY ALL
)
SELECT representation, label, sum(n)::BIGINT AS edges, sum(if(label = other, n, 0)) / sum(n) AS purity,
       first(other ORDER BY n DESC, other) FILTER (label <> other) AS closest_other
FROM links GROUP BY representation, label
