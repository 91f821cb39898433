"""Structured Streaming jobs that produce the same results as the batch jobs."""
