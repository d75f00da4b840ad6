"""Helpers that keep jobs distributed and resilient to data skew and executor loss."""
