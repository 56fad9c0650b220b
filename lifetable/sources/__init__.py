"""Readers and writers for the cohort, tile, follow-up and fold-manifest tables."""
