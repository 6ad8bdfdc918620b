"""Structured Streaming jobs over newly landed inspection files."""
