SELECT load_id, file_path, loaded_at, status, file_bytes, error_text
FROM load_log
WHERE feed = 'streams' AND loaded_at >= (SELECT max(loaded_at) FROM load_log) - INTERVAL 24 HOUR
