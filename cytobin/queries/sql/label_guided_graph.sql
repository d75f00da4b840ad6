-- uses: fuzzy_graph, label_codes
WITH damped AS (
    SELECT t, cell_a, cell_b,
           weight * CASE WHEN a.label IS NULL OR b.label IS NULL THEN exp(-1)
                         WHEN a.label <> b.label THEN exp(-2.5 / (1 - t)) ELSE 1 END AS v
    FROM (SELECT *, unnest([0.2, 0.5, 0.7, 0.9]::DOUBLE[]) AS t FROM fuzzy_graph)
    JOIN label_codes a ON a.cell_id = cell_a JOIN label_codes b ON b.cell_id = cell_b
), peaks AS (
    SELECT t, cell_id, max(v) AS peak FROM (SELECT t, v, unnest([cell_a, cell_b]) AS cell_id FROM damped)
    GROUP BY ALL
)
SELECT d.t AS target_weight, cell_a, cell_b, v / a.peak + v / b.peak - v / a.peak * v / b.peak AS weight
FROM damped d
JOIN peaks a ON a.t = d.t AND a.cell_id = cell_a JOIN peaks b ON b.t = d.t AND b.cell_id = cell_b
