"""Data tests and data quality audits for the raw feeds and the fact table."""
