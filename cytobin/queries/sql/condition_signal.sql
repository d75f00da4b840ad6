-- uses: usable_vectors, annotated_ids
WITH entries AS (
    SELECT representation, label, condition, sample_id, cell_id,
           generate_subscripts(vector, 1) AS axis, unnest(vector) AS value
    FROM usable_vectors JOIN annotated_ids USING (cell_id) WHERE label IS NOT NULL AND condition IN ('IR', 'NR')
), centred AS (
    SELECT *, avg(value) OVER (PARTITION BY representation, label, axis) AS overall_mean,
           avg(value) OVER (PARTITION BY representation, label, axis, condition) AS condition_mean,
           avg(value) OVER (PARTITION BY representation, label, axis, condition, sample_id) AS sample_mean
    FROM entries
)
SELECT representation, label, count(DISTINCT cell_id) AS cells,
       count(DISTINCT sample_id) FILTER (condition = 'IR') AS ir_samples,
       count(DISTINCT sample_id) FILTER (condition = 'NR') AS nr_samples,
       sum((value - overall_mean) ** 2) / cells AS total_variance,
       if(total_variance < 1e-9, NULL, sum((condition_mean - overall_mean) ** 2) / cells / total_variance)
           AS condition_share,
       if(total_variance < 1e-9, NULL, sum((sample_mean - condition_mean) ** 2) / cells / total_variance)
           AS sample_share
FROM centred GROUP BY representation, label
