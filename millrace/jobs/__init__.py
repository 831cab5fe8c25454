"""Batch jobs. Each takes input DataFrames and an output directory, and returns its main result."""
