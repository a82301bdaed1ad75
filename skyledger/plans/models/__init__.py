"""Statistical models. All are fitted on aggregates, so the flights are scanned once, not once per iteration."""
