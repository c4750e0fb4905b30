"""Structured Streaming jobs with exactly-once publishing."""
