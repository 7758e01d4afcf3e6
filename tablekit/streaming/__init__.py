"""Structured Streaming jobs: exactly-once ingest plus incremental refresh."""
