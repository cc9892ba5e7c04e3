SELECT stream_id, count(*) AS gaps, sum(missed)::BIGINT AS missed_readings, max(missed) AS longest_gap,
       sum(missed * (viewer_count + viewers_before))::DOUBLE / 8 AS missed_hours_watched
FROM (
    SELECT stream_id, viewer_count, lag(viewer_count) OVER in_order AS viewers_before,
           round(epoch(snapshot_timestamp - lag(snapshot_timestamp) OVER in_order) / 900)::BIGINT - 1 AS missed
    FROM fact_history
    WHERE stream_id IS NOT NULL AND viewer_count >= 0
    WINDOW in_order AS (PARTITION BY stream_id ORDER BY snapshot_timestamp)
)
WHERE missed > 0
GROUP BY stream_id
