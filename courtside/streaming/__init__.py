"""Structured Streaming jobs over the match feeds."""
