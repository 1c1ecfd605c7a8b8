"""Structured Streaming jobs over the click table."""
