"""Data quality checks and audits for raw and stored data."""
