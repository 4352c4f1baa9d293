"""Structured Streaming jobs over the message bus feeds."""
