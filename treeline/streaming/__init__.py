"""Structured Streaming jobs over the push event stream."""
