-- uses: nearest_cells
SELECT cell_id, (count(*) FILTER (found = 2))::INT AS shared, shared / nullif(count(dst), 0) AS jaccard
FROM check_embeddings
LEFT JOIN (SELECT src, dst, count(*) AS found FROM nearest_cells GROUP BY src, dst) ON src = cell_id
WHERE usable GROUP BY cell_id
