WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, snapshot_timestamp) AS slot, count(*) AS n FROM fact_history GROUP BY 1
),
rated AS (
    SELECT slot, coalesce(n, 0) AS fact_rows, median(n) OVER (PARTITION BY slot::TIME) AS usual_rows
    FROM (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM counts)
    LEFT JOIN counts USING (slot)
)
SELECT *, CASE WHEN fact_rows = 0 THEN 'missing'
               WHEN abs(fact_rows - usual_rows) <= greatest(usual_rows / 2, 3 * sqrt(usual_rows)) THEN 'normal'
               WHEN fact_rows < usual_rows THEN 'thin' ELSE 'swollen' END AS verdict
FROM rated
