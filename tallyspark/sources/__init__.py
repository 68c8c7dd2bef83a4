"""Typed readers for stored tables and landed feeds, and the versioned sinks."""
