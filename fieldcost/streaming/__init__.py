"""Restartable Structured Streaming jobs that keep stored tables and reports up to date."""
