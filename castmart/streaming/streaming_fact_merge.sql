SELECT * FROM ${keyed_snapshots} WHERE stream_id IS NOT NULL AND snapshot_timestamp IS NOT NULL
