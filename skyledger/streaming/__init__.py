"""Structured Streaming jobs that incrementally update tables in the store.

Data can arrive months late and late rows must not be dropped, so these jobs use no watermarks.
State bounded by the number of airlines, aircraft or airports and dates lives in Spark's state store.
Per-flight state grows with the data, so it lives in the output table itself, and each
micro-batch reads only the month partitions it affects.
"""
