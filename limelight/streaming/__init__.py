"""Structured Streaming jobs over the change feed and landing CSV files."""
