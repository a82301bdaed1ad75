"""Maintenance jobs for stored data. Each rewrites only the affected monthly partitions, in a single commit."""
