"""Statistical models fitted to the visit and parts histories."""
