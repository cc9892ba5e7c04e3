SELECT * FROM ${keyed_snapshots} QUALIFY snapshot_timestamp = max(snapshot_timestamp) OVER ()
