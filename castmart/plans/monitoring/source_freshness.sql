SELECT *, CASE WHEN seconds_behind IS NULL THEN 'never_loaded' WHEN seconds_behind > 3600 THEN 'stale'
               WHEN seconds_behind > 1800 THEN 'behind' ELSE 'fresh' END AS status
FROM (
    SELECT split_part(file_path, '/', 1) AS collector, feed,
           max(pulled_at) FILTER (status = 'loaded') AS last_pulled_at,
           date_diff('microsecond', last_pulled_at, any_value(log_end)) / 1e6 AS seconds_behind
    FROM (SELECT *, ${path_time} AS pulled_at, max(loaded_at) OVER () AS log_end FROM load_log)
    WHERE pulled_at IS NOT NULL AND feed IN ('streams', 'users', 'games')
      AND regexp_full_match(file_path, '[^/]+/' || feed || '/' || feed || '_\d{8}_\d{6}\.json')
    GROUP BY collector, feed
)
