WITH
active AS (
    SELECT DISTINCT user_id, date_trunc('week', snapshot_timestamp)::DATE AS monday
    FROM fact_history
    WHERE user_id IS NOT NULL
),
followed AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(monday) FROM active) - cohort_week) // 7))::INTEGER AS week_offset
    FROM (SELECT user_id, min(monday) AS cohort_week FROM active GROUP BY user_id)
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(monday) AS active_streamers,
       count(monday) / count(*) AS retention
FROM followed f
LEFT JOIN active a ON a.user_id = f.user_id AND a.monday = f.cohort_week + 7 * f.week_offset
GROUP BY cohort_week, week_offset
