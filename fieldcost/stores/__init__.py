"""Persisted tables that are updated incrementally, one batch of export lines at a time."""
