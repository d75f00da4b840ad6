SELECT cell_id,
       CASE WHEN latent IS NULL THEN 'missing' WHEN len(latent) <> 20 THEN 'wrong_length'
            WHEN len(list_filter(latent, lambda v: isfinite(v))) < 20 THEN 'not_finite'
            ELSE 'ok' END AS latent_status,
       CASE WHEN uncorrected IS NULL THEN 'missing' WHEN len(uncorrected) <> 30 THEN 'wrong_length'
            WHEN len(list_filter(uncorrected, lambda v: isfinite(v))) < 30 THEN 'not_finite'
            ELSE 'ok' END AS uncorrected_status,
       latent_status = 'ok' AND uncorrected_status = 'ok' AS usable
FROM cell_embeddings
