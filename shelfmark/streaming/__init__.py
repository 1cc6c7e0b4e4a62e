"""Structured Streaming jobs over the desk event stream."""
