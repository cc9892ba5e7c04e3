WITH loads AS (
    SELECT 'streams' AS feed, file_path, loaded_at FROM raw_streams
    UNION SELECT 'users', file_path, loaded_at FROM raw_users
    UNION SELECT 'games', file_path, loaded_at FROM raw_games
), elements AS (
    SELECT DISTINCT feed, file_path, loaded_at, list_position, element ->> 'id' AS id,
        element ->> if(feed = 'streams', 'started_at', 'created_at') AS time, element ->> 'viewer_count' AS viewers,
        feed <> 'games' AND time IS NOT NULL AND try_cast(time AS TIMESTAMP) IS NULL
            OR feed = 'streams' AND viewers IS NOT NULL AND try_cast(viewers AS BIGINT) IS NULL
            OR feed = 'streams' AND coalesce(element ->> 'is_mature', 'true') NOT IN ('true', 'false') AS is_bad,
        feed <> 'streams'
            OR (element ->> 'user_id') || (element ->> 'game_id') || viewers || loaded_at IS NOT NULL AS is_complete
    FROM ${raw_elements}
), judged AS (
    SELECT *, bool_or(is_bad) OVER (PARTITION BY feed, file_path, loaded_at) AS is_refused FROM elements
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, is_refused, id, if(feed = 'streams', loaded_at, NULL)
        ORDER BY loaded_at DESC NULLS FIRST, file_path DESC, list_position DESC
    ) AS place
    FROM judged
)
SELECT feed, file_path, loaded_at, if(bool_or(is_bad), 'refused', 'admitted') AS status, count(place) AS records,
    count(*) FILTER (is_bad) AS bad_records, count(id) FILTER (place = 1 AND is_complete AND NOT is_refused) AS written
FROM (FROM loads UNION ALL BY NAME FROM ranked)
GROUP BY feed, file_path, loaded_at
