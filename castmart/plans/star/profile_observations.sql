-- What each load said about each user.
SELECT *
FROM ${user_elements}
WHERE user_id IS NOT NULL AND loaded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, loaded_at ORDER BY file_path DESC, list_position DESC) = 1
