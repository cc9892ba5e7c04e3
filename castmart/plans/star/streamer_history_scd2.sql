WITH openings AS (
    SELECT *, to_json([user_login, display_name, description, profile_image_url])::VARCHAR AS profile
    FROM ${profile_observations}
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY loaded_at)
)
SELECT user_id, (row_number() OVER versions)::INTEGER AS version_no, user_login, display_name, description,
       profile_image_url, loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to,
       lead(loaded_at) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY user_id ORDER BY loaded_at)
