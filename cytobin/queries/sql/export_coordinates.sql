-- uses: check_embeddings, annotated_ids
SELECT cell_id, before_x AS x, before_y AS y, a.sample_id, a.condition, a.cell_type, note,
       latent[1] AS latent_1, latent[2] AS latent_2, latent[3] AS latent_3, latent[4] AS latent_4,
       latent[5] AS latent_5, latent[6] AS latent_6, latent[7] AS latent_7, latent[8] AS latent_8,
       latent[9] AS latent_9, latent[10] AS latent_10, latent[11] AS latent_11, latent[12] AS latent_12,
       latent[13] AS latent_13, latent[14] AS latent_14, latent[15] AS latent_15, latent[16] AS latent_16,
       latent[17] AS latent_17, latent[18] AS latent_18, latent[19] AS latent_19, latent[20] AS latent_20
FROM cell_embeddings JOIN check_embeddings USING (cell_id) JOIN annotated_ids a USING (cell_id)
WHERE usable
