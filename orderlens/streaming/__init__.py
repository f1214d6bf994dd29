"""Continuous forms of ingest, dedup, duplicate keys and the status mix, as Structured Streaming jobs."""
