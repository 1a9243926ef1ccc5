"""Batch jobs that build, export and maintain the course's tables."""
