SELECT from_game_id, to_game_id, count(*) AS switches, count(DISTINCT user_id) AS streamers,
       avg(change) AS avg_viewer_change
FROM (
    SELECT lag(game_id) OVER broadcast AS from_game_id, game_id AS to_game_id, user_id,
           viewer_count - lag(viewer_count) OVER broadcast AS change
    FROM fact_history
    WHERE stream_id IS NOT NULL AND game_id <> ''
    WINDOW broadcast AS (PARTITION BY stream_id ORDER BY snapshot_timestamp)
)
WHERE from_game_id <> to_game_id
GROUP BY from_game_id, to_game_id
