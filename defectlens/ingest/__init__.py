"""Ingest API responses, feeds and uploaded files into the raw tables."""
