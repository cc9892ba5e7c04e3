SELECT snapshot_timestamp, game_id, count(*) AS stream_count, count(viewer_count) AS measured_streams,
       coalesce(sum(viewer_count), 0)::BIGINT AS total_viewers, avg(viewer_count) AS avg_viewers,
       max(viewer_count) AS max_viewers
FROM fact_history
GROUP BY snapshot_timestamp, game_id
