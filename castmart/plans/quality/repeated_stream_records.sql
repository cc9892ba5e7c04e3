SELECT stream_id, snapshot_timestamp, count(*) AS copies, count(DISTINCT file_path) AS files,
       min(viewer_count) AS min_viewers, max(viewer_count) AS max_viewers
FROM ${stream_elements}
GROUP BY stream_id, snapshot_timestamp
HAVING count(*) > 1
