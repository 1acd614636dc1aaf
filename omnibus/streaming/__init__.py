"""Structured Streaming jobs over the captured-response log."""
