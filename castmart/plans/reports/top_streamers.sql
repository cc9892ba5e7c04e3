SELECT (row_number() OVER (ORDER BY total_viewers DESC, display_name NULLS LAST))::INTEGER AS place, *
FROM (
    SELECT display_name, sum(viewer_count)::BIGINT AS total_viewers, count(*) AS snapshot_count
    FROM fact_history
    JOIN ${stg_users} USING (user_id)
    GROUP BY display_name
    HAVING count(viewer_count) > 0
)
QUALIFY place <= 10
