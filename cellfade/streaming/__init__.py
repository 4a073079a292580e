"""Structured Streaming jobs that keep stored tables and published results up to date."""
