"""Structured Streaming jobs over trip records and the partner feed."""
