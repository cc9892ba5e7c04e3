SELECT date_trunc('hour', pulled_at) AS hour_start, game_id, count(*) AS readings,
       sum(viewers)::BIGINT AS total_viewers, max(viewers) AS max_viewers
FROM (
    SELECT stream_id, game_id, ${path_time} AS pulled_at, max(viewer_count) AS viewers
    FROM ${stream_elements}
    WHERE stream_id IS NOT NULL AND viewer_count IS NOT NULL AND game_id <> '' AND pulled_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY hour_start, game_id
