"""Incremental ingestion of point lines with Structured Streaming."""
