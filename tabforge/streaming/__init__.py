"""Structured Streaming versions of ingest, validation, pivoting and scoring."""
