SELECT date_trunc('hour', snapshot_timestamp) AS hour_start,
       coalesce(lower(nullif(language, '')), 'unknown') AS language, count(*) AS snapshot_count,
       coalesce(sum(viewer_count), 0)::DOUBLE / 4 AS hours_watched, max(viewer_count) AS max_viewers
FROM fact_history
GROUP BY 1, 2
