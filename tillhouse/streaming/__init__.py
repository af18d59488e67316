"""Structured Streaming versions of the jobs, which update their tables incrementally."""
