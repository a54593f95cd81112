"""Structured Streaming jobs over the listing feed."""
