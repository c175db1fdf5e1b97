"""Incremental loads and live reports as Structured Streaming queries."""
