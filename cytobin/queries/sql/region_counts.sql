-- uses: assigned_calls
SELECT cell_id, feature_index, feature, sum(mc)::BIGINT AS mc, sum(cov)::BIGINT AS cov, count(*) AS sites
FROM assigned_calls WHERE context LIKE 'CG%' GROUP BY ALL HAVING sum(cov) > 0
