"""Structured Streaming versions of the cleaning and metrics jobs, with exactly-once semantics."""
