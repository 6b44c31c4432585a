"""Structured Streaming jobs over feed files as they land."""
