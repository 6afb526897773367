"""Drop folder ingestion: turn CSV exports with arbitrary headers into published CSV reports."""
