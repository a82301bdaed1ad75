"""Spark data source for web archives (WARC, ISO 28500)."""
