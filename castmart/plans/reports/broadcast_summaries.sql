SELECT stream_id, first(user_id ORDER BY snapshot_timestamp) FILTER (user_id IS NOT NULL) AS user_id,
       min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen, count(*) AS snapshot_count,
       count(DISTINCT nullif(game_id, '')) AS games, max(viewer_count) AS peak_viewers,
       first(snapshot_timestamp ORDER BY viewer_count DESC, snapshot_timestamp) FILTER (viewer_count IS NOT NULL)
           AS peak_at,
       avg(viewer_count) AS avg_viewers, sum(viewer_count) / 4 AS hours_watched
FROM fact_history
WHERE stream_id IS NOT NULL
GROUP BY stream_id
