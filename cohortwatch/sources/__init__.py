"""Readers and writers for Parquet tables, CSV files, uploaded lines, scenarios and stored results."""
