-- Every element of the three raw tables, with its file, load time and position.
SELECT feed, file_path, loaded_at, unnest(range(len(elements)))::INTEGER AS list_position, unnest(elements) AS element
FROM (
    SELECT feed, file_path, loaded_at,
           CASE WHEN json_valid(raw_json) THEN json_extract(raw_json, '$[*]') END AS elements
    FROM (
        SELECT 'streams' AS feed, * FROM raw_streams
        UNION ALL SELECT 'users', * FROM raw_users
        UNION ALL SELECT 'games', * FROM raw_games
    )
)
