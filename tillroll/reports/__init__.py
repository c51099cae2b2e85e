"""Sales and customer reports. Each pre-aggregates, so window partitions scale with the date range."""
