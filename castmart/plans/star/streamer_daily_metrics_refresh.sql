SELECT user_id, snapshot_timestamp::DATE AS snapshot_date, count(*) AS snapshot_count,
       count(DISTINCT stream_id) AS broadcasts, sum(viewer_count)::BIGINT AS total_viewers,
       max(viewer_count) AS peak_viewers, avg(viewer_count) AS avg_viewers
FROM (
    SELECT * EXCLUDE (built_at) FROM fact_history
    UNION ALL
    SELECT * FROM ${unmerged_snapshots} WHERE stream_id IS NOT NULL
)
WHERE user_id IS NOT NULL AND viewer_count IS NOT NULL
GROUP BY user_id, snapshot_date
