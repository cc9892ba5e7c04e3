SELECT feed, date_trunc('hour', loaded_at) AS hour_start, count(*) FILTER (status = 'loaded') AS files_loaded,
       count(*) FILTER (status <> 'loaded') AS files_failed,
       coalesce(sum(file_bytes) FILTER (status = 'loaded'), 0)::BIGINT AS bytes_loaded
FROM load_log
WHERE loaded_at >= (SELECT max(loaded_at) FROM load_log) - INTERVAL 24 HOUR
GROUP BY feed, hour_start
