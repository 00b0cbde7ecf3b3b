"""Structured Streaming jobs over a stream of raw orders."""
