WITH replayed AS (
    SELECT *
    FROM ${keyed_snapshots}
    WHERE stream_id IS NOT NULL AND snapshot_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stream_snapshot_id ORDER BY snapshot_timestamp DESC) = 1
)
SELECT *, 'updated' AS merge_action FROM replayed SEMI JOIN fact_history USING (stream_snapshot_id)
UNION ALL
SELECT *, 'inserted' FROM replayed ANTI JOIN fact_history USING (stream_snapshot_id)
UNION ALL
SELECT * EXCLUDE (built_at), 'kept' FROM fact_history ANTI JOIN replayed USING (stream_snapshot_id)
