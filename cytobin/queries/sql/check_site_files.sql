-- uses: site_fields, parse_regions
WITH judged AS (
    SELECT *, kind = 'short' OR (kind IN ('non_integer', 'bad_value') AND context ILIKE 'CG%'
                                 AND chrom IN (SELECT chrom FROM parse_regions WHERE status = 'ok')) AS faulty
    FROM site_fields
)
SELECT file_path, count(*) FILTER (kind = 'comment') AS comment_lines,
       count(*) FILTER (kind NOT IN ('comment', 'short')) AS input_sites,
       count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (faulty AND kind = 'non_integer') AS non_integer,
       count(*) FILTER (faulty AND kind = 'bad_value') AS bad_values,
       min(line_no) FILTER (faulty) AS first_bad_line, count(*) FILTER (faulty) = 0 AS passed
FROM judged GROUP BY file_path
