-- uses: keyed_annotations
SELECT * FROM keyed_annotations QUALIFY count(*) OVER (PARTITION BY match_id) = 1
