WITH uploads AS (
    SELECT feed, file_path, count(DISTINCT landed_at) AS n_uploads, max(landed_at) AS last_upload
    FROM ${feed_uploads}
    GROUP BY ALL
), attempts AS (
    SELECT feed, file_path, count(*) FILTER (status = 'loaded') AS n_logged, count(*) AS n_attempts,
        list_sort(list(DISTINCT loaded_at) FILTER (status = 'loaded')) AS logged_times
    FROM load_log
    GROUP BY ALL
), stored AS (
    SELECT feed, file_path, count(*) AS n_rows, list_sort(list(DISTINCT loaded_at)) AS stored_times
    FROM (
        SELECT 'streams' AS feed, * FROM raw_streams
        UNION ALL SELECT 'users', * FROM raw_users
        UNION ALL SELECT 'games', * FROM raw_games
    )
    GROUP BY ALL
)
SELECT feed, file_path, coalesce(n_uploads, 0) AS uploads, coalesce(n_logged, 0) AS logged_loads,
    coalesce(n_attempts - n_logged, 0) AS failed_attempts, coalesce(n_rows, 0) AS raw_rows,
    CASE WHEN raw_rows > logged_loads THEN 'unlogged' WHEN raw_rows < logged_loads THEN 'lost'
         WHEN raw_rows = 0 THEN if(failed_attempts > 0, 'failed', 'waiting')
         WHEN stored_times IS DISTINCT FROM logged_times THEN 'mistimed' WHEN raw_rows > 1 THEN 'reloaded'
         WHEN last_upload > stored_times[1] THEN 'overwritten' ELSE 'loaded' END AS verdict
FROM uploads FULL JOIN attempts USING (feed, file_path) FULL JOIN stored USING (feed, file_path)
