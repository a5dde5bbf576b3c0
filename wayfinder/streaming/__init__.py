"""Structured Streaming versions of the cohort build."""
