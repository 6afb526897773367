"""Analyses of the exports, the merged histories and the costed ledgers."""
