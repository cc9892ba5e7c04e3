-- The typed stream elements, repeats included.
SELECT file_path, list_position, loaded_at AS snapshot_timestamp,
       element ->> 'id' AS stream_id, element ->> 'user_id' AS user_id,
       element ->> 'user_login' AS user_login, element ->> 'user_name' AS user_name,
       element ->> 'game_id' AS game_id, element ->> 'game_name' AS game_name,
       element ->> 'type' AS stream_type, element ->> 'title' AS stream_title,
       try_cast(element ->> 'viewer_count' AS BIGINT) AS viewer_count,
       try_cast(regexp_extract(element ->> 'started_at', '^[\d-]{10}T[\d:.]+') AS TIMESTAMP) AS started_at_timestamp,
       element ->> 'language' AS language,
       CASE element ->> 'is_mature' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_mature,
       json_extract(element, '$.tags[*]') AS tags
FROM ${raw_elements}
WHERE feed = 'streams'
