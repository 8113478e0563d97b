"""Structured Streaming jobs that update stored tables with exactly-once semantics."""
