-- uses: refresh_annotations
SELECT *, cells / sum(cells) OVER (PARTITION BY old_type) AS share_of_old
FROM (
    SELECT coalesce(e.cell_type, 'Unannotated') AS old_type, r.cell_type AS new_type, count(*) AS cells
    FROM cell_embeddings e JOIN refresh_annotations r USING (cell_id) GROUP BY ALL
)
