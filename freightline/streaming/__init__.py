"""Structured Streaming jobs over landed Bronze files."""
