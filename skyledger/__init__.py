"""Load, validate and analyse flight-operations data with Apache Spark."""
