"""Structured Streaming forms of the stateful marketplace jobs."""
