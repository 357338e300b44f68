"""Feeds processed as Structured Streaming queries with exactly-once batch commits."""
