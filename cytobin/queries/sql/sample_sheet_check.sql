-- uses: text_rules
WITH cleaned AS (
    SELECT if(list_contains(missing, coalesce(sample_id, '')), '',
              regexp_replace(sample_id, padding, '', 'g')) AS sample_id,
           if(list_contains(missing, coalesce(condition, '')), '',
              upper(regexp_replace(condition, padding, '', 'g'))) AS stated
    FROM sample_sheet, text_rules
), judged AS (
    SELECT sample_id, min(stated) AS stated, count(*) AS sheet_rows,
           CASE WHEN sample_id = '' THEN 'empty_id' WHEN count(*) > 1 THEN 'duplicate'
                WHEN min(stated) NOT IN ('IR', 'NR') THEN 'bad_condition' ELSE 'ok' END AS status
    FROM cleaned GROUP BY sample_id
)
SELECT sample_id, if(status = 'ok', stated, NULL) AS condition, sheet_rows, status FROM judged
