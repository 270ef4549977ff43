"""Structured Streaming jobs over the order tables."""
