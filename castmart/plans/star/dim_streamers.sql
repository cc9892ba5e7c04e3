SELECT user_id, user_login, display_name, description, profile_image_url, created_at FROM ${stg_users}
