"""Production monitoring for ingestion, data quality and service failures."""
