"""Models trained on cleaned events. Each is fitted on aggregates computed in a single pass."""
