-- The typed user elements, repeats included.
SELECT file_path, list_position,
       element ->> 'id' AS user_id, element ->> 'login' AS user_login, element ->> 'display_name' AS display_name,
       element ->> 'type' AS user_type, element ->> 'description' AS description,
       element ->> 'profile_image_url' AS profile_image_url,
       try_cast(regexp_extract(element ->> 'created_at', '^[\d-]{10}T[\d:.]+') AS TIMESTAMP) AS created_at,
       loaded_at
FROM ${raw_elements}
WHERE feed = 'users'
