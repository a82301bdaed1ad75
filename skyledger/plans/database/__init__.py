"""Staging, reporting and import jobs for a store backed by a relational database."""
