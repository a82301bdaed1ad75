"""Standard reports: three per-batch reports, plus flight hours across the whole store."""
