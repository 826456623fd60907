"""Incremental versions of the jobs with Structured Streaming."""
