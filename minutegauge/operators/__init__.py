"""Core DataFrame transformations: cleaning, metrics, lookups and merges."""
