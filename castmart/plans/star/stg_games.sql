SELECT * EXCLUDE (file_path, list_position)
FROM ${game_elements}
QUALIFY row_number() OVER (
    PARTITION BY game_id ORDER BY loaded_at DESC NULLS FIRST, file_path DESC, list_position DESC
) = 1
