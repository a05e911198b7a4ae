"""Structured Streaming refresh of vault tables."""
