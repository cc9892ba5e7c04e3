"""Build the star schema from the raw tables: staging, dimensions, the fact table and derived tables."""
