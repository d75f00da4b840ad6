-- uses: region_dispersion
WITH shaped AS (
    SELECT cell_id, feature_index, mc, c.cov, mean_rate AS p, dispersion AS d, d / (1 - d) AS step,
           lgamma(c.cov + 1) - lgamma(mc + 1) - lgamma(c.cov - mc + 1) AS choices
    FROM region_counts c JOIN region_dispersion USING (feature_index)
)
SELECT cell_id, feature_index,
       CASE WHEN p IN (0, 1) THEN 0 ELSE choices + mc * ln(p) + (cov - mc) * ln(1 - p) END AS binomial,
       CASE WHEN p IN (0, 1) THEN 0 ELSE choices
           + coalesce(list_sum(list_transform(range(mc), lambda i: ln(p + i * step))), 0)
           + coalesce(list_sum(list_transform(range(cov - mc), lambda i: ln(1 - p + i * step))), 0)
           - list_sum(list_transform(range(cov), lambda i: ln(1 + i * step))) END AS beta_binomial
FROM shaped
