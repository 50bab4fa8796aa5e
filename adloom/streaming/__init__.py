"""Structured Streaming load jobs with exactly-once semantics across restarts."""
