"""DataFrame transformations that make up the visit and parts reports."""
