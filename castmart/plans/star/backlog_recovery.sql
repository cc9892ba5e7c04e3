WITH waiting AS (
    SELECT file_path, content AS raw_json, ${path_time} AS loaded_at
    FROM landed_files
    WHERE regexp_full_match(file_path, '[^/]+/streams/streams_\d{8}_\d{6}\.json') AND loaded_at IS NOT NULL
      AND file_path NOT IN (SELECT file_path FROM load_log WHERE status = 'loaded')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC) = 1
), raw_streams AS (
    FROM waiting
)
SELECT *
FROM ${keyed_snapshots}
WHERE stream_id IS NOT NULL AND user_id IS NOT NULL AND game_id IS NOT NULL AND viewer_count IS NOT NULL
