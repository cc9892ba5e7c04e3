SELECT stream_id, snapshot_timestamp, user_id, viewer_count, baseline_rows, total / baseline_rows AS baseline_viewers
FROM (
    SELECT *, count(*) OVER last_hour AS baseline_rows, sum(viewer_count) OVER last_hour AS total
    FROM fact_history
    WHERE stream_id IS NOT NULL AND viewer_count IS NOT NULL
    WINDOW last_hour AS (
        PARTITION BY stream_id ORDER BY snapshot_timestamp
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
WHERE baseline_rows >= 2 AND viewer_count * baseline_rows >= greatest(3 * total, total + 100 * baseline_rows)
