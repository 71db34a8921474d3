"""End-to-end jobs of the finance model, each a function of DataFrames returning a DataFrame."""
