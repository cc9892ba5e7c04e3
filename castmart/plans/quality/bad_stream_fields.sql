WITH fields AS (
    SELECT DISTINCT file_path, loaded_at, list_position, field_name, element ->> field_name AS raw_value
    FROM (
        SELECT *, unnest(['id', 'user_id', 'game_id', 'viewer_count', 'started_at', 'is_mature']) AS field_name
        FROM ${raw_elements}
        WHERE feed = 'streams'
    )
)
SELECT file_path, loaded_at, list_position, field_name,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'uncastable' END AS problem, raw_value
FROM fields
WHERE CASE field_name
          WHEN 'viewer_count' THEN try_cast(raw_value AS BIGINT) IS NULL
          WHEN 'started_at' THEN raw_value IS NOT NULL AND try_cast(raw_value AS TIMESTAMP) IS NULL
          WHEN 'is_mature' THEN raw_value NOT IN ('true', 'false')
          ELSE raw_value IS NULL
      END
