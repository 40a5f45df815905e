"""Utilities for balanced, restartable cluster jobs: salting, slicing and shared scratch storage."""
