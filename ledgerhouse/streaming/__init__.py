"""Structured Streaming jobs over landing folders of feed files."""
