SELECT s.stream_id, s.snapshot_timestamp, s.user_id, s.viewer_count, p.user_login, p.display_name,
       p.loaded_at AS profile_loaded_at
FROM ${stg_streams} s
ASOF LEFT JOIN ${profile_observations} p ON p.user_id = s.user_id AND s.snapshot_timestamp >= p.loaded_at
WHERE s.stream_id IS NOT NULL AND s.snapshot_timestamp IS NOT NULL
