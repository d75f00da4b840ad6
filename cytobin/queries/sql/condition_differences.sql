-- uses: pseudobulk_counts
WITH sides AS (
    SELECT label, feature_index, condition, count(*) AS n, avg(rate) AS mean, var_samp(rate) / count(*) AS spread
    FROM pseudobulk_counts GROUP BY ALL HAVING count(*) >= 2
)
SELECT label, feature_index, ir.n AS ir_samples, nr.n AS nr_samples, ir.mean AS ir_rate, nr.mean AS nr_rate,
       ir.mean - nr.mean AS difference,
       if(sqrt(ir.spread + nr.spread) < 1e-9, NULL, difference / sqrt(ir.spread + nr.spread)) AS t_value
FROM sides ir JOIN sides nr USING (label, feature_index) WHERE ir.condition = 'IR' AND nr.condition = 'NR'
