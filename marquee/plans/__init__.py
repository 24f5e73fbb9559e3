"""Whole jobs: each takes a SparkSession and the folder holding the input
tables, runs the operators, commits whatever the job commits, and returns the
result DataFrame."""
