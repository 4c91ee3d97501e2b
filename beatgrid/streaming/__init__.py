"""Structured Streaming jobs over landed batches."""
