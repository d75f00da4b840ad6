-- uses: region_counts, annotated_ids
SELECT sample_id, condition, label, feature_index, count(*) AS cells,
       sum(c.mc)::BIGINT AS mc, sum(c.cov)::BIGINT AS cov, sum(c.mc) / sum(c.cov) AS rate
FROM region_counts c JOIN annotated_ids USING (cell_id) WHERE label IS NOT NULL GROUP BY ALL
