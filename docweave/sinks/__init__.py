"""Sinks: a commit-logged versioned folder and the keyed document target built on it."""

__all__ = []
