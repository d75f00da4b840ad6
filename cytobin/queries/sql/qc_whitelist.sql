-- uses: header_lines
SELECT sample_id || '__' || barcode AS cell_id, sample_id, min(raw_cell) AS raw_cell, count(*) AS listings
FROM header_lines WHERE passed AND sample_id <> '' AND barcode <> '' GROUP BY ALL
