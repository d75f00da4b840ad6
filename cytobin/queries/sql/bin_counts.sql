-- uses: tile_genome
SELECT cell_id, c.chrom, start_pos, end_pos, sum(mc)::BIGINT AS mc, sum(cov)::BIGINT AS cov
FROM site_calls c JOIN tile_genome t ON c.chrom = t.chrom AND (greatest(pos, 1) - 1) // 5000 = bin
WHERE pos > start_pos AND pos <= end_pos AND context ILIKE 'CG%' AND mc BETWEEN 0 AND cov
GROUP BY ALL HAVING sum(cov) > 0
