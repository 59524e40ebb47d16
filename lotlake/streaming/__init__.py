"""Structured Streaming jobs that ingest landing files and incrementally update tables as raw rows arrive."""
