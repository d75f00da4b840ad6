WITH settings AS (
    SELECT sample_dir, setting, setting_value,
           CASE WHEN regexp_full_match(setting_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(setting_value) AS DOUBLE) END AS number
    FROM qc_provenance
    UNION ALL
    SELECT sample_dir, NULL, NULL, NULL FROM qc_headers
), checks AS (
    SELECT sample_dir,
           count(*) FILTER (setting = 'min_sites' AND number = 300000) > 0 AS min_sites_ok,
           count(*) FILTER (setting = 'max_sites' AND number = 10000000) > 0 AS max_sites_ok,
           count(*) FILTER (setting = 'min_meth' AND number = 55) > 0 AS min_meth_ok,
           count(*) FILTER (setting = 'max_meth' AND setting_value = 'none') > 0 AS max_meth_ok
    FROM settings GROUP BY sample_dir
)
SELECT *, min_sites_ok AND max_sites_ok AND min_meth_ok AND max_meth_ok AS passed FROM checks
