SELECT user_id, user_login, display_name, description, profile_image_url, created_at, loaded_at AS source_loaded_at
FROM ${stg_users}
WHERE user_id IS NOT NULL
