WITH marked AS (
    SELECT *, game_id IS DISTINCT FROM lag(game_id) OVER (PARTITION BY stream_id ORDER BY snapshot_timestamp) AS opens
    FROM fact_history
    WHERE stream_id IS NOT NULL AND game_id IS NOT NULL
)
SELECT stream_id, segment_no, game_id, min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
       count(*) AS snapshot_count, avg(viewer_count) AS avg_viewers
FROM (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY stream_id ORDER BY snapshot_timestamp))::INTEGER AS segment_no
    FROM marked
)
GROUP BY stream_id, segment_no, game_id
