"""Structured Streaming jobs over the bureau status feed."""
