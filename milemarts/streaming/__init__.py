"""Structured Streaming versions of the load, fact and user-level marts."""
