"""A variational model of region counts that produces a batch-corrected latent embedding per cell."""
