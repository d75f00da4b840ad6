SELECT chrom, start_pos // 5000 AS bin, start_pos, least(start_pos + 5000, chrom_size) AS end_pos
FROM (SELECT *, unnest(range(0, chrom_size, 5000)) AS start_pos FROM chrom_sizes)
