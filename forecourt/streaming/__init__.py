"""Structured Streaming jobs: incremental ingest, mart refresh and running aggregates."""
