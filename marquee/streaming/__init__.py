"""Structured Streaming jobs that incrementally update tables as scrapes and exports arrive."""
