"""Structured Streaming jobs over a stream of fetched article pages."""
