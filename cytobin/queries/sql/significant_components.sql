-- uses: usable_vectors
WITH entries AS (
    SELECT unnest(range(1, 31))::INT AS component, unnest(vector) AS value
    FROM usable_vectors WHERE representation = 'uncorrected'
), gaps AS (
    SELECT component, abs(sum(step) OVER (PARTITION BY component ORDER BY value)) AS gap,
           count(*) FILTER (step = 1) OVER (PARTITION BY component) AS n
    FROM (SELECT component, value, 1 AS step FROM entries
          UNION ALL SELECT component - 1, value, -1 FROM entries WHERE component > 1)
), distances AS (
    SELECT component, n, if(component < 30, max(gap) / n, NULL) AS d FROM gaps GROUP BY component, n
), tests AS (
    SELECT component, d,
           if(d = 0, 1, 2 * list_sum(list_transform(range(1, 5000),
                                                    lambda j: (-1) ** (j - 1) * exp(-j * j * n * d * d)))) AS p
    FROM distances
)
SELECT component, d AS ks_distance, if(p < 1e-12, 0, p) AS p_value,
       component <= (SELECT coalesce(min(component), 30) FROM tests WHERE p > 0.1) AS kept
FROM tests
