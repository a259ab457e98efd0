"""Structured Streaming jobs for ingestion, mart refreshes and monitoring."""
