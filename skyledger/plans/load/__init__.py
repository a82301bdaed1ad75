"""Ingestion of raw data into the store: staging, commit, backfill and quarantine replay."""
