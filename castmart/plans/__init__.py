"""Jobs and reports, organized by pipeline stage.

Each module exposes two interfaces: composable functions on DataFrames and warehouses, and named
queries `(spark, data_dir) -> DataFrame` that run them on a dataset directory. Named queries that
write tables use a scratch warehouse unless given a `target`, and leave the dataset unmodified.
"""
