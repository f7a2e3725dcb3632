"""Incremental (Structured Streaming) versions of the ingest and CTR jobs."""
