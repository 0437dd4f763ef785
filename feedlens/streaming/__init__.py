"""Structured Streaming jobs over the keyed record stream."""
