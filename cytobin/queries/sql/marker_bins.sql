-- uses: informative_bins, annotated_ids
WITH members AS (
    SELECT cell_id, label FROM annotated_ids SEMI JOIN bin_counts USING (cell_id) WHERE label IS NOT NULL
), sizes AS (
    SELECT label, count(*) AS inside, greatest((SELECT count(*) FROM members) - count(*), 1) AS outside
    FROM members GROUP BY label
), hits AS (
    SELECT label, chrom, start_pos, count(*) AS own,
           sum(count(*)) OVER (PARTITION BY chrom, start_pos) - count(*) AS others
    FROM scored_bins JOIN members USING (cell_id) JOIN informative_bins USING (chrom, start_pos)
    WHERE score > 0.95 GROUP BY label, chrom, start_pos
)
SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY own * outside - others * inside DESC, chrom, start_pos))::INT
           AS marker_rank,
       chrom, start_pos, own / inside AS share_in, others / outside AS share_out
FROM hits JOIN sizes USING (label) WHERE own * outside > others * inside QUALIFY marker_rank <= 20
