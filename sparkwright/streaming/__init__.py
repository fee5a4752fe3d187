"""Structured Streaming versions of the staging loads."""
