-- uses: annotated_ids
SELECT cell_id, excluded, label,
       if(label IS NULL, -1, dense_rank() OVER (ORDER BY label NULLS LAST) - 1)::INT AS label_code
FROM annotated_ids SEMI JOIN cell_embeddings USING (cell_id)
