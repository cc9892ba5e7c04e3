WITH staged AS (
    SELECT *
    FROM ${keyed_snapshots}
    WHERE stream_id IS NOT NULL AND snapshot_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stream_snapshot_id ORDER BY snapshot_timestamp DESC) = 1
), upserts AS (
    SELECT 1 AS commit_no, history AS new FROM (SELECT * EXCLUDE (built_at) FROM fact_history) AS history
    UNION ALL
    SELECT 2, staged FROM staged
    WHERE snapshot_timestamp > ALL (SELECT snapshot_timestamp FROM fact_history)
      AND user_id IS NOT NULL AND game_id IS NOT NULL AND viewer_count IS NOT NULL
    UNION ALL
    SELECT 3, staged FROM staged
), changes AS (
    SELECT *, lag(new) OVER (PARTITION BY new.stream_snapshot_id ORDER BY commit_no) AS old
    FROM upserts
    QUALIFY new IS DISTINCT FROM old
)
SELECT commit_no, if(old IS NULL, 'insert', 'after') AS change_type, new.* FROM changes
UNION ALL
SELECT commit_no, 'before', old.* FROM changes WHERE old IS NOT NULL
