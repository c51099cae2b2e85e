"""Batch and streaming readers for the message log and Parquet tables."""
