"""Reusable DataFrame transformations shared by the jobs, reports, models and streams."""
