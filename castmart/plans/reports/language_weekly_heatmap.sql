WITH
slotted AS (
    SELECT coalesce(nullif(lower(language), ''), 'unknown') AS language, isodow(snapshot_timestamp)::INTEGER AS weekday,
           hour(snapshot_timestamp)::INTEGER AS hour_of_day, snapshot_timestamp, coalesce(viewer_count, 0) AS viewers
    FROM fact_history
),
slots AS (
    SELECT weekday, hour_of_day, count(DISTINCT snapshot_timestamp) AS snapshots, sum(viewers) AS all_viewers
    FROM slotted
    GROUP BY weekday, hour_of_day
)
SELECT language, weekday, hour_of_day, count(*) / snapshots AS avg_live_streams,
       sum(viewers) / snapshots AS avg_concurrent_viewers, sum(viewers) / nullif(all_viewers, 0) AS viewer_share
FROM slotted
JOIN slots USING (weekday, hour_of_day)
GROUP BY language, weekday, hour_of_day, snapshots, all_viewers
