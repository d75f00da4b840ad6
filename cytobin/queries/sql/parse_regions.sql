WITH named AS (
    SELECT *, chrom IS NOT NULL AND start_pos IS NOT NULL AND end_pos IS NOT NULL AS given,
           regexp_extract(feature, '^(chr[^:]+):([0-9]{1,18})-([0-9]{1,18})$', ['c', 's', 'e']) AS colon,
           regexp_extract(feature, '^(chr.+?)[_-]([0-9]{1,18})[_-]([0-9]{1,18})$', ['c', 's', 'e']) AS dashed,
           if(colon['c'] <> '', colon, dashed) AS parts
    FROM retained_regions
), located AS (
    SELECT feature_no, feature, if(given, chrom, nullif(parts['c'], '')) AS chrom,
           if(given, start_pos, try_cast(parts['s'] AS BIGINT)) AS start_pos,
           if(given, end_pos, try_cast(parts['e'] AS BIGINT)) AS end_pos
    FROM named
), checked AS (
    SELECT *, CASE WHEN chrom IS NULL THEN 'unparseable'
                   WHEN start_pos < 0 OR end_pos <= start_pos THEN 'bad_interval'
                   WHEN start_pos % 5000 <> 0 THEN 'unaligned'
                   WHEN end_pos - start_pos > 5000 THEN 'too_wide' END AS fault
    FROM located
), judged AS (
    SELECT * EXCLUDE (fault),
           coalesce(fault, if(count(*) OVER (PARTITION BY fault, chrom, start_pos) > 1, 'duplicate', 'ok')) AS status
    FROM checked
)
SELECT *, if(status = 'ok', row_number() OVER (PARTITION BY status ORDER BY feature_no) - 1, NULL) AS feature_index
FROM judged
