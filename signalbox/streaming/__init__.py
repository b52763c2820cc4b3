"""Helpers for running Structured Streaming queries with exactly-once batch commits."""
