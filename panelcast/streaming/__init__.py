"""Structured Streaming ingestion of sheet files as they arrive."""
