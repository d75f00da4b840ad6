-- uses: annotated_ids
SELECT cell_id, matched, a.sample_id, a.condition, a.cell_type, exclude_from_main_analysis, technical_batch,
       a.sample_id IS DISTINCT FROM e.sample_id OR a.condition IS DISTINCT FROM e.condition
           OR a.cell_type IS DISTINCT FROM e.cell_type AS changed
FROM cell_embeddings e JOIN annotated_ids a USING (cell_id)
