"""Structured Streaming jobs for incoming CSV files and the change feed."""
