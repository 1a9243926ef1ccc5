"""Structured Streaming jobs that incrementally update tables as events and files arrive."""
