"""Utilities that keep work evenly distributed across partitions when keys are skewed."""
