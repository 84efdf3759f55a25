"""Batch jobs that compose operators, write tables and are safe to rerun after an interruption."""
