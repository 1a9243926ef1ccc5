"""Read-only reports on participation, progress, timing and data quality."""
