"""Read-only reports on scheduling, data quality and event activity."""
