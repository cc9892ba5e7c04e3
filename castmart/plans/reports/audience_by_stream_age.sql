SELECT (epoch_us(snapshot_timestamp) - epoch_us(started_at_timestamp)) // 900000000 * 15 AS age_minutes,
       count(*) AS observations, count(DISTINCT stream_id) AS streams, avg(viewer_count) AS avg_viewers,
       avg(viewer_count / peak) AS avg_share_of_peak
FROM (
    SELECT *, max(viewer_count) OVER (PARTITION BY stream_id) AS peak
    FROM fact_history
    WHERE stream_id IS NOT NULL AND viewer_count >= 0 AND started_at_timestamp <= snapshot_timestamp
)
WHERE peak > 0
GROUP BY age_minutes
