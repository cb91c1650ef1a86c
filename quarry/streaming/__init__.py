"""Structured Streaming jobs: incremental ingest, running frequencies, live queries."""
