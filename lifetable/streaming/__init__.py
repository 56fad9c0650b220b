"""Structured Streaming jobs: follow-up upserts and running tile statistics."""
