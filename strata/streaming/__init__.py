"""Structured Streaming jobs over delivered event files."""
