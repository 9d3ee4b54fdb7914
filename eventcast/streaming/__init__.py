"""Structured Streaming versions of the ingest, roll-up and example jobs."""
