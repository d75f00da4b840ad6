WITH totals AS (
    SELECT cell_id, count(DISTINCT (chrom, pos)) AS positions, sum(mc) AS mc, sum(cov) AS cov
    FROM site_calls
    WHERE context ILIKE 'CG%' AND chrom IS NOT NULL AND pos >= 1 AND cov > 0 AND mc BETWEEN 0 AND cov
    GROUP BY cell_id
)
SELECT cell_id, coalesce(positions, 0) AS sites, 100 * mc / cov AS meth_percent,
       CASE WHEN sites < 300 THEN 'too_few_sites' WHEN sites > 10000 THEN 'too_many_sites'
            WHEN 100 * mc < 55 * cov THEN 'low_methylation' ELSE 'pass' END AS status
FROM (SELECT DISTINCT cell_id FROM site_calls) LEFT JOIN totals USING (cell_id)
