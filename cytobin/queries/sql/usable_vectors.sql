-- uses: check_embeddings
SELECT cell_id, unnest(['latent', 'uncorrected']) AS representation,
       unnest([latent::DOUBLE[], uncorrected::DOUBLE[]]) AS vector
FROM cell_embeddings JOIN check_embeddings USING (cell_id) WHERE usable
