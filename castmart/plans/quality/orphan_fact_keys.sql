SELECT key_column, key_value, count(*) AS fact_rows, coalesce(sum(viewer_count), 0)::BIGINT AS total_viewers,
       min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen
FROM (
    SELECT 'user_id' AS key_column, user_id AS key_value, * FROM fact_history ANTI JOIN ${user_elements} USING (user_id)
    UNION ALL
    SELECT 'game_id', game_id, * FROM fact_history ANTI JOIN ${game_elements} USING (game_id)
)
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
