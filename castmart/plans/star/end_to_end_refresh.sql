WITH kept AS (
    SELECT *
    FROM ${pulled_streams}
    QUALIFY row_number() OVER (PARTITION BY stream_id, pulled_at ORDER BY collector DESC, list_position DESC) = 1
)
SELECT game_name, count(DISTINCT stream_id) AS unique_streams, count(DISTINCT user_id) AS streamers,
       avg(viewer_count) AS avg_viewers
FROM kept JOIN user_directory USING (user_id) JOIN game_catalog USING (game_id)
WHERE stream_id IS NOT NULL AND viewer_count IS NOT NULL AND game_id <> ''
GROUP BY game_name
