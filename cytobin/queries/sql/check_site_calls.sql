-- uses: parse_regions
WITH checked AS (
    SELECT cell_id, count(*) OVER (PARTITION BY cell_id) AS checked_calls,
           CASE WHEN pos IS NULL OR mc IS NULL OR cov IS NULL THEN 'missing_number'
                WHEN pos < 1 THEN 'bad_position' WHEN mc < 0 OR cov < 0 THEN 'negative_count'
                WHEN mc > cov THEN 'mc_above_cov' END AS rule
    FROM site_calls
    WHERE context ILIKE 'CG%' AND chrom IN (SELECT chrom FROM parse_regions WHERE status = 'ok')
)
SELECT cell_id, rule, count(*) AS violations, checked_calls FROM checked WHERE rule IS NOT NULL GROUP BY ALL
