"""Analyses composed from the operators; each query function takes (spark, data_dir)."""
