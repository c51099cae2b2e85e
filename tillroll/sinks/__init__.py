"""Sinks for file-based and database keyed tables, the search index, the topic and file exports."""
