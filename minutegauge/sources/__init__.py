"""Readers and writers: JSON Lines input, CSV and Parquet tables, and the shared workspace."""
