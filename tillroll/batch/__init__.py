"""Batch jobs. Each takes a SparkSession and settings, and is safe to rerun after a partial failure."""
