"""Structured Streaming versions of the recurring loads."""
