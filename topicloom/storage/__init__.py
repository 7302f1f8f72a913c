"""Shared storage utilities: path helpers, scratch data, and tables with atomic commits."""
