-- uses: parse_regions
WITH records AS (
    SELECT true AS is_cell, row_number() OVER (ORDER BY cell_no) - 1 AS place, cell_id || chr(0) AS record
    FROM selected_cells
    UNION ALL
    SELECT false, feature_index, concat_ws(chr(9), feature, chrom, start_pos, end_pos) || chr(10)
    FROM parse_regions WHERE status = 'ok'
), chunks AS (
    SELECT is_cell, place // 1024 AS chunk, count(*) AS size, sha256(string_agg(record, '' ORDER BY place)) AS digest
    FROM records GROUP BY ALL
)
SELECT coalesce(sum(size) FILTER (is_cell), 0)::BIGINT AS cells,
       coalesce(sum(size) FILTER (NOT is_cell), 0)::BIGINT AS features,
       count(*) FILTER (is_cell) AS cell_chunks, count(*) FILTER (NOT is_cell) AS region_chunks,
       sha256(coalesce(string_agg(digest, '' ORDER BY chunk) FILTER (is_cell), '')) AS cell_digest,
       sha256(coalesce(string_agg(digest, '' ORDER BY chunk) FILTER (NOT is_cell), '')) AS region_digest,
       'CGN' AS context, 5000 AS bin_size
FROM chunks
