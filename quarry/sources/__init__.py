"""Dump ingest: line scans, attribute maps, the post corpus, typed tables, checks."""
