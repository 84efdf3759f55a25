"""Reports on cleaned events for dashboards, debugging and incident analysis."""
