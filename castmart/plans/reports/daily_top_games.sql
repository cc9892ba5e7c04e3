WITH chart AS (
    SELECT *, (row_number() OVER (PARTITION BY snapshot_date ORDER BY hours_watched DESC, game_id))::INTEGER AS place,
           hours_watched / nullif(sum(hours_watched) OVER (PARTITION BY snapshot_date), 0) AS share
    FROM (
        SELECT snapshot_timestamp::DATE AS snapshot_date, game_id, sum(viewer_count) / 4 AS hours_watched
        FROM fact_history
        WHERE viewer_count IS NOT NULL AND game_id <> ''
        GROUP BY snapshot_date, game_id
    )
)
SELECT t.snapshot_date, t.place, t.game_id, game_name, t.hours_watched, t.share, y.place AS previous_place
FROM chart t
LEFT JOIN chart y ON y.game_id = t.game_id AND y.snapshot_date = t.snapshot_date - 1
LEFT JOIN game_catalog c ON c.game_id = t.game_id
WHERE t.place <= 10
