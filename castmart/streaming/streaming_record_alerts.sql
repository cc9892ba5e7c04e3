WITH records AS (
    SELECT user_id, snapshot_timestamp, max(viewer_count) AS viewers
    FROM fact_history
    WHERE user_id IS NOT NULL AND viewer_count IS NOT NULL
    GROUP BY user_id, snapshot_timestamp
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY snapshot_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY coalesce(viewers > max(viewers) OVER earlier, true)
)
SELECT *, lag(viewers) OVER streamer AS previous_record, lag(snapshot_timestamp) OVER streamer AS previous_record_at
FROM records
WINDOW streamer AS (PARTITION BY user_id ORDER BY snapshot_timestamp)
QUALIFY previous_record IS NOT NULL
