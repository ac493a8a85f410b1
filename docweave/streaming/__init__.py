"""Structured Streaming versions of the sync and of reply parsing."""
