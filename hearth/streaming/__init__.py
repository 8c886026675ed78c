"""Structured Streaming jobs: history copy, landing ingest, keyed upserts."""
