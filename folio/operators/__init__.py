"""Analytic operators: each takes input DataFrames and returns a result DataFrame."""
