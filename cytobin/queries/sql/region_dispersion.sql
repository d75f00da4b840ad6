-- uses: region_counts
WITH sums AS (
    SELECT feature_index, count(*) AS k, sum(cov) AS n, p, sum(cov::DOUBLE * cov) AS s, max(cov) AS deepest,
           sum(if(p IN (0, 1), 0, (mc - cov * p) ** 2 / (cov * p * (1 - p)))) AS x
    FROM (
        SELECT *, sum(mc) OVER by_region / sum(cov) OVER by_region AS p
        FROM region_counts WINDOW by_region AS (PARTITION BY feature_index)
    ) GROUP BY feature_index, p
), estimates AS (
    SELECT *, if(k = 1 OR p IN (0, 1) OR deepest = 1, 0, (x - (k - 1)) / (n - s / n - (k - 1))) AS d FROM sums
)
SELECT feature_index, k AS cells, n::BIGINT AS cov, p AS mean_rate, if(d < 1e-9, 0, least(d, 0.99)) AS dispersion
FROM estimates
