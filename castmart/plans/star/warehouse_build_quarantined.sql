WITH
elements AS (
    SELECT feed, loaded_at::DATE AS load_date, count(*) AS records FROM ${raw_elements} GROUP BY ALL
),
kept AS (
    SELECT 'streams' AS feed, snapshot_timestamp::DATE AS load_date,
           stream_id IS NULL OR user_id IS NULL OR game_id IS NULL OR viewer_count IS NULL
               OR snapshot_timestamp IS NULL AS is_bad
    FROM ${stg_streams}
    UNION ALL SELECT 'users', loaded_at::DATE, user_id IS NULL FROM ${stg_users}
    UNION ALL SELECT 'games', loaded_at::DATE, game_id IS NULL FROM ${stg_games}
)
SELECT CASE e.feed WHEN 'streams' THEN 'fact_stream_snapshots' WHEN 'users' THEN 'dim_streamers' ELSE 'dim_games' END
           AS target,
       e.load_date, records, records - count(is_bad) AS superseded,
       count(*) FILTER (is_bad) AS quarantined, count(*) FILTER (NOT is_bad) AS written
FROM elements e
LEFT JOIN kept k ON k.feed = e.feed AND k.load_date IS NOT DISTINCT FROM e.load_date
GROUP BY e.feed, e.load_date, records
