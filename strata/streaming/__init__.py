"""Structured Streaming versions of the warehouse loads."""
