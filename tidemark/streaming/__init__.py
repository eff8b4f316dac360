"""Structured Streaming versions of the ingest and mart jobs."""
