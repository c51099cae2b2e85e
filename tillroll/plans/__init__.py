"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query that wraps a job runs it against temporary copies of its targets and returns their final
contents, so the data directory is never modified.
"""
