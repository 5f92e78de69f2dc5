"""Structured Streaming versions of the log, click-rate and scoring jobs."""
