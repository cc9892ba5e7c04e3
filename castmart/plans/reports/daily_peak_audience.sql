SELECT *
FROM (
    SELECT game_id, snapshot_timestamp::DATE AS snapshot_date, (sum(viewer_count) OVER moment)::BIGINT AS peak_viewers,
           snapshot_timestamp AS peak_at, count(*) OVER moment AS live_streams,
           stream_id AS top_stream_id, viewer_count AS top_stream_viewers
    FROM fact_history
    WHERE stream_id IS NOT NULL AND viewer_count IS NOT NULL AND game_id <> ''
    WINDOW moment AS (PARTITION BY game_id, snapshot_timestamp)
)
QUALIFY row_number() OVER (
    PARTITION BY game_id, snapshot_date ORDER BY peak_viewers DESC, peak_at, top_stream_viewers DESC, top_stream_id
) = 1
