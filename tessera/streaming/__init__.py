"""Structured Streaming jobs over landed file feeds."""
