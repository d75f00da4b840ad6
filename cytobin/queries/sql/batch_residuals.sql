-- uses: region_dispersion, annotated_ids
WITH rated AS (
    SELECT cell_id, feature_index, sample_id AS batch, mc, c.cov, dispersion,
           sum(mc) OVER by_batch / sum(c.cov) OVER by_batch AS p
    FROM region_counts c JOIN annotated_ids USING (cell_id) JOIN region_dispersion USING (feature_index)
    WINDOW by_batch AS (PARTITION BY feature_index, sample_id)
), standardized AS (
    SELECT *, if(p IN (0, 1), 0, (mc - cov * p) / sqrt(cov * p * (1 - p) * (1 + (cov - 1) * dispersion))) AS r
    FROM rated
)
SELECT cell_id, feature_index, batch, p AS batch_rate, if(abs(r) < 1e-9, 0, r) AS residual FROM standardized
