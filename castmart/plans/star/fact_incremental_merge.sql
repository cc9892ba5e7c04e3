WITH candidates AS (
    SELECT *
    FROM ${fact_first_load}
    WHERE snapshot_timestamp > (SELECT coalesce(max(snapshot_timestamp), '-infinity') FROM fact_history)
)
SELECT * FROM candidates
UNION ALL
SELECT * EXCLUDE (built_at) FROM fact_history ANTI JOIN candidates USING (stream_snapshot_id)
