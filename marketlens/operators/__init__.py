"""Analyses over the marketplace tables, each a function from DataFrames to a lazy DataFrame."""
