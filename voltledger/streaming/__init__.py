"""Structured Streaming jobs that update tables incrementally as exports and records arrive."""
