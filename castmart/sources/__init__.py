"""Data sources and sinks: input datasets, landed files, raw feeds and warehouse tables."""
