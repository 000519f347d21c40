"""Structured Streaming jobs over the web log and the scoring requests."""
