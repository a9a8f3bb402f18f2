"""Structured Streaming jobs that incrementally update tables as export rows arrive."""
