"""Structured Streaming jobs that incrementally update tables as log files arrive."""
