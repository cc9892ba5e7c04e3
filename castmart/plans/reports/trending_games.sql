WITH
used AS (
    SELECT *, ((SELECT max(snapshot_timestamp)::DATE FROM fact_history) - snapshot_timestamp::DATE) // 7 AS weeks_ago
    FROM fact_history
    WHERE viewer_count IS NOT NULL AND game_id <> ''
),
marked AS (SELECT *, max(weeks_ago) OVER (PARTITION BY game_id, user_id) = 0 AS is_gained FROM used WHERE weeks_ago < 2)
SELECT game_id, coalesce(sum(viewer_count) FILTER (weeks_ago = 0), 0) / 4 AS recent_hours,
       coalesce(sum(viewer_count) FILTER (weeks_ago = 1), 0) / 4 AS prior_hours,
       (recent_hours - prior_hours) / nullif(prior_hours, 0) AS growth,
       count(DISTINCT user_id) FILTER (weeks_ago = 0) AS recent_streamers,
       count(DISTINCT user_id) FILTER (is_gained) AS gained_streamers
FROM marked
GROUP BY game_id
