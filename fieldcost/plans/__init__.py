"""Predefined jobs. Each takes a SparkSession and an input table directory, and returns a DataFrame.

Jobs that also write output accept `out_dir`. If it is omitted, they write to a shared scratch
directory that exists for the lifetime of the application.
"""
