"""Reports on the star schema, for dashboards and analysts."""
