"""Data sources and sinks: landing folders, the Parquet store and databases."""
