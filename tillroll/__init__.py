"""Sales transaction ingest, live totals and analytics on PySpark."""

__version__ = "0.1.0"
