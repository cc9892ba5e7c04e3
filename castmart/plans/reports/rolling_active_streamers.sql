WITH
active AS (
    SELECT DISTINCT user_id, snapshot_timestamp::DATE AS active_date,
           min(snapshot_timestamp::DATE) OVER (PARTITION BY user_id) AS first_date
    FROM fact_history
    WHERE user_id IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(active_date), max(active_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM active
),
recent AS (
    SELECT snapshot_date, user_id, first_date,
           snapshot_date - max(active_date) AS nearest, snapshot_date - min(active_date) AS farthest
    FROM calendar
    LEFT JOIN active ON active_date BETWEEN snapshot_date - 7 AND snapshot_date
    GROUP BY snapshot_date, user_id, first_date
)
SELECT snapshot_date, count(*) FILTER (nearest = 0) AS daily_active, count(*) FILTER (nearest <= 6) AS weekly_active,
       count(*) FILTER (first_date = snapshot_date) AS new_streamers,
       count(*) FILTER (farthest = 0 AND first_date < snapshot_date) AS returning_streamers
FROM recent
GROUP BY snapshot_date
