"""Ingestion monitoring: load attempts, volumes, latency and missing data."""
