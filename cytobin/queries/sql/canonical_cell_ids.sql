-- uses: id_spellings
SELECT * FROM id_spellings WHERE raw_id IN (
    SELECT cell_id FROM selected_cells
    UNION SELECT cell_id FROM cell_annotations
    UNION SELECT cell_id FROM cell_embeddings
)
