-- uses: assigned_calls
SELECT requested, cell_id, feature_index, sum(mc)::BIGINT AS mc, sum(cov)::BIGINT AS cov, count(*) AS sites
FROM (
    SELECT 'CHN' AS requested, * FROM assigned_calls WHERE regexp_matches(context, '^C[^G]')
    UNION ALL
    SELECT 'CAC', * FROM assigned_calls WHERE context = 'CAC'
) GROUP BY ALL HAVING sum(cov) > 0
