"""Structured Streaming forms of the trip jobs."""
