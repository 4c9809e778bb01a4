"""Whole jobs: read tables from a folder, run the steps, store, return results.

Each job takes the SparkSession and the folder of input tables, plus its own
parameters, and returns a DataFrame of its result.
"""
