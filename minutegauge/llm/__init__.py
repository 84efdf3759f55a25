"""Operators that prepare training data from a text corpus. No other package depends on them."""
