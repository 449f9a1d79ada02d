"""Predefined queries and jobs. Each takes a SparkSession and the landing directory, and returns a DataFrame."""
