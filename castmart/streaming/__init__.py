"""Structured Streaming jobs that keep warehouse tables up to date.

Most of these jobs must handle arbitrarily late data or retain state indefinitely, so no watermark could
evict their state. They store it in warehouse tables instead, where it is partition-pruned by day, reduced
before each shuffle, and queryable. Where a watermark does apply, state lives in Spark's state store.
"""
