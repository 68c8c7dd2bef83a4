"""Relational building blocks reused by the pipelines."""
