SELECT * EXCLUDE (file_path, list_position, tags) FROM ${winning_streams}
