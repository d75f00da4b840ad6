-- uses: parse_regions, region_counts
SELECT *, CASE WHEN max_cov <= 65535 THEN 'uint16' WHEN max_cov <= 4294967295 THEN 'uint32'
               ELSE 'overflow' END AS count_width,
       cells * features * CASE count_width WHEN 'uint16' THEN 4 WHEN 'uint32' THEN 8 END AS dense_bytes
FROM (
    SELECT (SELECT count(*) FROM selected_cells) AS cells,
           (SELECT count(*) FROM parse_regions WHERE status = 'ok') AS features, count(*) AS entries,
           coalesce(sum(mc), 0)::BIGINT AS total_mc, coalesce(sum(cov), 0)::BIGINT AS total_cov,
           coalesce(max(mc), 0) AS max_mc, coalesce(max(cov), 0) AS max_cov
    FROM region_counts
)
