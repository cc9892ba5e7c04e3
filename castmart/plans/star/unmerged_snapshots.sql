-- The staged streams that are newer than everything in the stored fact.
SELECT *
FROM ${keyed_snapshots}
WHERE snapshot_timestamp > (SELECT coalesce(max(snapshot_timestamp), '-infinity') FROM fact_history)
