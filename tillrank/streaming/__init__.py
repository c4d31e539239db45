"""Structured Streaming jobs that incrementally update tables as purchases arrive."""
