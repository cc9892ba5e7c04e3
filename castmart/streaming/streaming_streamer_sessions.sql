WITH marked AS (
    SELECT *, coalesce(snapshot_timestamp > lag(snapshot_timestamp) OVER streamer + INTERVAL 40 MINUTE, true) AS opens
    FROM fact_history
    WHERE user_id IS NOT NULL
    WINDOW streamer AS (PARTITION BY user_id ORDER BY snapshot_timestamp)
)
SELECT user_id, min(snapshot_timestamp) AS session_start, max(snapshot_timestamp) AS session_end,
       count(*) AS snapshot_count, count(DISTINCT stream_id) AS broadcasts, max(viewer_count) AS peak_viewers
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY snapshot_timestamp) AS session_no FROM marked)
GROUP BY user_id, session_no
