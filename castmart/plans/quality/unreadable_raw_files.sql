SELECT feed, file_path, min(problem) AS problem, count(problem) AS unreadable_rows,
       count(problem) < count(*) AS is_recovered, max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, CASE WHEN coalesce(raw_json, '') = '' THEN 'no_text'
                   WHEN NOT json_valid(raw_json) THEN 'invalid_json'
                   WHEN json_type(raw_json) <> 'ARRAY' THEN 'not_an_array' END AS problem
    FROM (
        SELECT 'streams' AS feed, * FROM raw_streams
        UNION ALL SELECT 'users', * FROM raw_users
        UNION ALL SELECT 'games', * FROM raw_games
    )
)
GROUP BY feed, file_path
HAVING unreadable_rows > 0
