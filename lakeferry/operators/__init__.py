"""Reusable transformations for jobs. Each takes DataFrames and returns a DataFrame."""
