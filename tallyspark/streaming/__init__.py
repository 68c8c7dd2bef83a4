"""Structured Streaming versions of the feed merges."""
