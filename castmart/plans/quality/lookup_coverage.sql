WITH
elements AS (
    SELECT split_part(file_path, '/', 1) AS collector, ${path_time} AS pulled_at, feed, element ->> 'id' AS id,
           element ->> 'user_id' AS user_id, nullif(element ->> 'game_id', '') AS game_id
    FROM (
        SELECT feed, file_path, element FROM ${raw_elements}
        UNION ALL SELECT 'streams', file_path, NULL FROM raw_streams
    )
    WHERE regexp_full_match(file_path, '[^/]+/' || feed || '/' || feed || '_\d{8}_\d{6}\.json')
      AND pulled_at IS NOT NULL
),
answers AS (SELECT DISTINCT collector, pulled_at, feed, id FROM elements)
SELECT s.collector, s.pulled_at,
       count(DISTINCT user_id) AS users_mentioned, count(DISTINCT user_id) FILTER (u.id IS NULL) AS users_missing,
       count(DISTINCT game_id) AS games_mentioned, count(DISTINCT game_id) FILTER (g.id IS NULL) AS games_missing
FROM elements s
LEFT JOIN answers u ON u.collector = s.collector AND u.pulled_at = s.pulled_at AND u.feed = 'users' AND u.id = s.user_id
LEFT JOIN answers g ON g.collector = s.collector AND g.pulled_at = s.pulled_at AND g.feed = 'games' AND g.id = s.game_id
WHERE s.feed = 'streams'
GROUP BY s.collector, s.pulled_at
