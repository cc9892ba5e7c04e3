SELECT stream_id, extracted_at, user_id, game_id, viewer_count, list_position, snapshot_timestamp AS loaded_at
FROM (SELECT *, ${path_time} AS extracted_at FROM ${stream_elements})
WHERE stream_id IS NOT NULL AND extracted_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stream_id, extracted_at
    ORDER BY snapshot_timestamp DESC NULLS FIRST, file_path DESC, list_position DESC
) = 1
