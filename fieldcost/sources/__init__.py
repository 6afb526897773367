"""Readers and writers for input tables, CSV exports, published reports and stored tables."""
