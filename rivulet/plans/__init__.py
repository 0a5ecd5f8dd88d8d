"""End-to-end batch jobs.  Each takes input DataFrames and returns a DataFrame."""
