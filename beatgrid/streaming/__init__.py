"""Structured Streaming forms of the landing-table jobs."""
