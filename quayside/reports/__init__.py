"""Ingestion audits and analyses of the ingested data."""
