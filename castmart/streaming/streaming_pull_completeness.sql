WITH landings AS (
    SELECT split_part(file_path, '/', 1) AS collector, ${path_time} AS pulled_at, feed, min(landed_at) AS landed_at
    FROM ${feed_uploads}
    WHERE regexp_full_match(file_path, '[^/]+/' || feed || '/' || feed || '_\d{8}_\d{6}\.json')
      AND pulled_at IS NOT NULL
    GROUP BY ALL
)
SELECT collector, pulled_at, min(landed_at) FILTER (feed = 'streams') AS streams_landed_at,
       min(landed_at) FILTER (feed = 'users') AS users_landed_at,
       min(landed_at) FILTER (feed = 'games') AS games_landed_at,
       CASE WHEN count(*) < 3 THEN 'incomplete' WHEN max(landed_at) > pulled_at + INTERVAL 15 MINUTE THEN 'late'
            ELSE 'on_time' END AS status
FROM landings
GROUP BY collector, pulled_at
